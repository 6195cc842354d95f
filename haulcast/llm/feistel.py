"""A keyed permutation over an integer range of any size."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 12


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network with cycle walking (Black and Rogaway, 2002), or its inverse.

    The round function is keyed SHAKE-256. Each ``tweak`` selects an independent permutation.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, size: int, tweak: str) -> int:
        """Encrypt ``value`` within ``range(size)``, or decrypt it if ``inverse`` is set."""
        modulus = math.isqrt(size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{size}/".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_index]) + half.to_bytes(num_bytes))
            return int.from_bytes(state.digest(num_bytes + 16))

        left, right = divmod(value, modulus)
        while True:
            if self.inverse:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (permuted := left * modulus + right) < size:
                return permuted

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Apply the cipher to a sequence in which each position has its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]
