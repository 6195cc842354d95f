"""Term extraction: lowercase words, plus prefix stems to cover inflections."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEM_LENGTHS = (4, 6)

TERM_FREQUENCIES_TYPE = "array<struct<term: string, uses: int>>"
COUNTS_TYPE = "terms array<int>, counts array<int>, words int"


def term_uses(texts: pa.Array) -> pa.ListArray:
    """Return each text's terms and their frequencies. Stems end in an asterisk, as in ``idio*``."""
    row_indices, word_ids, word_forms = _words(texts)
    vocabulary = pc.unique(pa.concat_arrays(word_forms)).drop_null()
    offsets, term_ids, counts = _build_sparse_counts(
        len(texts), row_indices, word_ids, word_forms, vocabulary
    )
    frequencies = pa.StructArray.from_arrays(
        [vocabulary.take(term_ids), counts], ["term", "uses"]
    )
    return pa.ListArray.from_arrays(offsets, frequencies)


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's term indices in ``vocabulary``, term counts and total word count."""
    row_indices, word_ids, word_forms = _words(texts)
    offsets, *flat_arrays = _build_sparse_counts(
        len(texts), row_indices, word_ids, word_forms, vocabulary
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in flat_arrays]
    word_counts = np.bincount(row_indices, minlength=len(texts)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [*list_arrays, word_counts], ["terms", "counts", "words"]
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row index and dictionary id, plus the word and stem forms of each id."""
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    tokens = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(cleaned.cast(pa.string()))
    )
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary)
    word_forms = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        word_forms.append(
            pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)
        )
    return (
        pc.list_parent_indices(tokens).to_numpy(),
        encoded.indices.to_numpy(),
        word_forms,
    )


def _build_sparse_counts(
    num_texts: int,
    row_indices: np.ndarray,
    word_ids: np.ndarray,
    word_forms: list[pa.Array],
    vocabulary: pa.Array,
) -> list[np.ndarray]:
    packed_keys = []
    for form in word_forms:
        term_ids = pc.index_in(form, vocabulary).fill_null(-1).to_numpy()[word_ids]
        in_vocabulary = term_ids >= 0
        packed_keys.append(row_indices[in_vocabulary] << 32 | term_ids[in_vocabulary])
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(num_texts + 1))
    return [
        array.astype(np.int32) for array in (offsets, packed_keys & 0xFFFFFFFF, counts)
    ]
