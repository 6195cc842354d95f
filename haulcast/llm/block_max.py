"""Exact nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from haulcast.llm.arrays import concat_ranges

BLOCK_SIZE = 64


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index whose posting lists are split into cells, one per term and example block.

    Each cell stores its maximum weight. This gives an upper bound on the score of any example in a
    block, so blocks that cannot beat the current top-k are pruned without being scanned.
    """

    cells_of_term: np.ndarray
    block_of_cell: np.ndarray
    largest_of_cell: np.ndarray
    postings_of_cell: np.ndarray
    place_in_block: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocabulary_size: int,
    ) -> "BlockMaxIndex":
        """Build an index from (example ID, term, positive weight) postings, blocked by ID range."""
        order = np.lexsort((example_ids, terms))
        terms, weights = terms[order], weights[order]
        blocks, positions = divmod(example_ids[order], BLOCK_SIZE)
        cell_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        return cls(
            cells_of_term=np.searchsorted(
                terms[cell_starts], np.arange(vocabulary_size + 1)
            ),
            block_of_cell=blocks[cell_starts],
            largest_of_cell=np.maximum.reduceat(weights, cell_starts),
            postings_of_cell=np.append(cell_starts, len(terms)),
            place_in_block=positions.astype(np.uint8),
            weights=weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` examples by positive dot product.

        Ties are broken by the lowest example ID.
        """
        cells, lengths = _gather_group_members(self.cells_of_term, terms)
        blocks = self.block_of_cell[cells]
        query_weights = np.repeat(weights, lengths)
        upper_bounds = np.bincount(blocks, query_weights * self.largest_of_cell[cells])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        example_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            block_to_slot = np.full(len(upper_bounds), -1)
            block_to_slot[batch] = np.arange(len(batch))
            in_batch = block_to_slot[blocks] >= 0
            postings, lengths = _gather_group_members(
                self.postings_of_cell, cells[in_batch]
            )
            slots = np.repeat(block_to_slot[blocks[in_batch]], lengths)
            batch_scores = np.bincount(
                slots * BLOCK_SIZE + self.place_in_block[postings],
                np.repeat(query_weights[in_batch], lengths) * self.weights[postings],
            )
            threshold = (
                np.partition(batch_scores, -k)[-k] if len(batch_scores) > k else 0
            )
            hits = np.flatnonzero((batch_scores >= threshold) & (batch_scores > 0))
            example_ids = np.concatenate(
                [
                    example_ids,
                    batch[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE,
                ]
            )
            scores = np.concatenate([scores, batch_scores[hits]])
            top_k = np.lexsort((example_ids, -scores))[:k]
            example_ids = example_ids[top_k]
            scores = scores[top_k]
            if len(top_k) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return example_ids, scores


def _gather_group_members(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices and lengths of the selected groups in a ragged array."""
    lengths = offsets[groups + 1] - offsets[groups]
    return concat_ranges(offsets[groups], lengths), lengths
