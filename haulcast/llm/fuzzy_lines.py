"""Fuzzy line-level deduplication across a corpus.

Lines are normalised to lower-case words, and two lines match if their edit similarity is high.
Candidate pairs have SimHash fingerprints within a small Hamming distance or, since a few edits can
flip many bits, share a key from ``generate_blocking_keys``. The first occurrence in each connected
component is kept, ordered by document id and then line number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    crc32,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from haulcast.llm.components import find_component_roots
from haulcast.llm.corpus import document_key, pack_rows
from haulcast.llm.edit_similarity import is_similar
from haulcast.llm.expressions import let
from haulcast.llm.line_keys import is_prose, generate_blocking_keys
from haulcast.llm.simhash import (
    find_close_fingerprint_pairs,
    compute_fingerprints,
    estimate_hamming_radius,
)
from haulcast.operators.joins import Lookup
from haulcast.operators.merge import one_per_key
from haulcast.session import shuffles_released, staged

# Matches any separator between words that is not already a single space.
_IRREGULAR_SEPARATOR = r"(?U)\P{Alnum}(?:\P{Alnum}++|(?<! ))"
_POSITION_COLUMNS = ["lacks_id", "doc_id", "text_hash", "line_no"]

# Lines that share a fingerprint are split into blocks of this size, which are compared pairwise.
BLOCK_LINES = 1_024


def dedup_lines(
    docs: DataFrame, max_bits: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their count in ``lines_removed``.

    Lines without a letter or digit are always kept, and a null text stays null. Null ids sort last.
    Rows with the same id and text are treated as one document and get the same result. An existing
    ``lines_removed`` column is replaced and all others pass through. Empty input yields empty
    output.
    """
    with shuffles_released(docs.sparkSession):
        lines = staged(_first_occurrences(docs), compression="zstd")
        candidates, close_pairs = _generate_candidates(lines, max_bits, min_similarity)
        duplicate_ids = _find_duplicate_line_ids(
            lines, candidates, close_pairs, min_similarity
        )
        retained = _collect_per_document(
            lines.join(duplicate_ids, "id", "left_anti"), col("place.line_no")
        )

    joined = pack_rows(docs, key=document_key()).join(
        retained.as_join_side(), "key", "left"
    )
    deduped_row = let(
        split("row.text", "\n"), lambda parts: _filter_text_lines(parts, col("items"))
    )
    return joined.select(inline(array(deduped_row)))


def normalise_line(line: Column) -> Column:
    """Normalise a line to lower-case words separated by single spaces."""
    return trim(regexp_replace(lower(line), _IRREGULAR_SEPARATOR, " "))


def _has_word(line: Column) -> Column:
    return line.rlike(r"(?U)\p{Alnum}")


def _collect_per_document(lines: DataFrame, item: Column) -> Lookup:
    """Group lines by document ``key`` and collect ``item`` into the list ``items``."""
    # The aggregation sorts the lines, which is several times faster with a numeric leading key.
    grouped = lines.groupBy(
        "place.text_hash", col("place").dropFields("line_no").alias("key")
    )
    return Lookup.of(grouped.agg(collect_list(item).alias("items")).drop("text_hash"))


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with an ``id`` and its first position (``place``).

    Each task shuffles at most one copy of a line, so very common lines do not become hot keys.
    Ids are consecutive within a task so that they take little space when stored with each key.
    """
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    occurrences = (
        docs.select(document_key().alias("key"), "text")
        .select("key.*", exploded)
        .filter(_has_word(col("line")))
        .withColumn("line", normalise_line(col("line")))
        .withColumns({"digest": xxhash64("line"), "checksum": crc32("line")})
    )
    distinct_lines = one_per_key(occurrences, ["digest", "checksum"], _POSITION_COLUMNS)
    position = struct(*_POSITION_COLUMNS).alias("place")
    return distinct_lines.select(
        monotonically_increasing_id().alias("id"), position, "line"
    )


def _find_shared_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return (id, key) rows, with one ``key`` per distinct set of lines sharing a blocking key.

    Near duplicates share most of their keys and would otherwise be paired again under each one.
    """
    by_key = Window.partitionBy("key")
    return (
        generate_blocking_keys(lines, "id", min_similarity)
        .withColumn("holders", count("*").over(by_key))
        .filter("holders > 1")
        .select("id", bit_xor(xxhash64("id")).over(by_key).alias("key"))
        .distinct()
    )


def _generate_candidates(
    lines: DataFrame, max_bits: int, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the (id, fingerprint) rows with a candidate match, and the close fingerprint pairs.

    A shared blocking key is treated as an extra fingerprint that is paired only with itself.
    """
    keys = staged(_find_shared_keys(lines, min_similarity))
    features = {"length": length("line"), "is_prose": is_prose(col("line"))}
    fingerprints = staged(
        compute_fingerprints(lines.withColumns(features), ["id"], list(features))
    )
    counts = staged(fingerprints.groupBy("fingerprint").count())
    shared = (
        counts.filter("count > 1")
        .select("fingerprint")
        .union(keys.select("key").distinct())
    )
    shared = shared.select("fingerprint", "fingerprint")
    close_pairs = staged(
        find_close_fingerprint_pairs(counts, counts.count(), max_bits).union(shared)
    )
    paired = close_pairs.select(
        explode(array("one", "other")).alias("fingerprint")
    ).distinct()
    columns = ["id", "length", expr("if(is_prose, fingerprint, NULL) AS prose_print")]
    simhash_candidates = fingerprints.join(paired, "fingerprint").select(
        *columns, "fingerprint"
    )
    return (
        staged(
            simhash_candidates.union(
                fingerprints.join(keys, "id").select(*columns, "key")
            )
        ),
        close_pairs,
    )


def _find_duplicate_line_ids(
    lines: DataFrame,
    candidates: DataFrame,
    close_pairs: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return the ``id`` of each distinct line that shares a component with an earlier line.

    Verifying every candidate pair would be quadratic in the number of variants of a line, so a
    sparse subset is verified first, followed by only the pairs still in different components.
    """
    candidate_ids = Lookup.of(candidates.select("id").distinct())
    sorted_lines = lines.join(candidate_ids.as_join_side(), "id").orderBy("place")
    # Replace the position struct with an integer, which is much faster to join and aggregate on.
    indexed = staged(sorted_lines.withColumn("place", monotonically_increasing_id()))
    variants = staged(candidates.join(indexed["id", "place"], "id").drop("id"))
    texts = indexed["place", "line"]

    is_match = is_similar(col("line_a"), col("line_b"), min_similarity)
    seed_pairs = staged(_sparse_pairs(variants, close_pairs))
    text_pairs = seed_pairs.join(texts.toDF("a", "line_a"), "a").join(
        texts.toDF("b", "line_b"), "b"
    )
    roots = find_component_roots(text_pairs.filter(is_match)["a", "b"])
    members = staged(
        _assign_tiles(_with_component(variants, roots), close_pairs, min_similarity)
    )
    new_edges = staged(_find_tile_links(members, texts, min_similarity))
    if not new_edges.isEmpty():
        roots = find_component_roots(roots.union(new_edges))
    return indexed.join(roots.select(col("node").alias("place")), "place").select("id")


def _sparse_pairs(variants: DataFrame, close_pairs: DataFrame) -> DataFrame:
    """Return a sparse subset of the candidate pairs.

    Each line is paired with its leader, the first line with the same fingerprint. Each leader is
    also paired with the first and last leader among the close fingerprints.
    """
    leaders = staged(
        variants.groupBy("fingerprint").agg(F.min("place").alias("leader"))
    )
    star_edges = variants.join(leaders, "fingerprint").select("place", "leader")
    neighbours = (
        close_pairs.filter("one != other")
        .join(leaders.toDF("one", "a"), "one")
        .join(leaders.toDF("other", "b"), "other")
        .selectExpr("stack(2, a, b, b, a) AS (leader, neighbour)")
        .groupBy("leader")
        .agg(array(F.min("neighbour"), F.max("neighbour")).alias("ends"))
    )
    return _canonicalise_pairs(
        star_edges.union(neighbours.select("leader", explode("ends")))
    )


def _with_component(variants: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each line's component ``root``. Only unmatched lines keep their ``prose_print``."""
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "place", "root"
    )
    singleton_fingerprint = when(isnull("root"), col("prose_print"))
    joined = variants.join(components, "place", "left")
    return joined.withColumns(
        {"prose_print": singleton_fingerprint, "root": coalesce("root", "place")}
    )


def _assign_tiles(
    variants: DataFrame, close_pairs: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign lines to tiles: pairs of blocks with close fingerprints that may contain a new match.

    Each fingerprint's lines are sorted by component and split into blocks, so blocks filled by the
    same component need no comparison. The first line has already been compared with all the others
    and gets its own block. When a block is paired with itself, its first and last components each
    appear on only one ``side``.
    """
    by_fingerprint = Window.partitionBy("fingerprint")
    block_index = floor(
        (row_number().over(by_fingerprint.orderBy("root", "place")) - 1) / BLOCK_LINES
    )
    block = when(col("place") == F.min("place").over(by_fingerprint), -1).otherwise(
        block_index
    )
    lines = staged(variants.withColumn("block", block))
    block_stats = struct(
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.min("root").alias("first"),
        F.max("root").alias("last"),
    )
    blocks = lines.groupBy("fingerprint", "block").agg(block_stats)
    min_length = floor(greatest("a.shortest", "b.shortest") * min_similarity)
    tiles = (
        close_pairs.join(blocks.toDF("one", "block_a", "a"), "one")
        .join(blocks.toDF("other", "block_b", "b"), "other")
        .filter("one != other OR block_a BETWEEN 0 AND block_b")
        .filter("least(a.first, b.first) < greatest(a.last, b.last)")
        .filter(least("a.longest", "b.longest") >= min_length)
    )
    sides = staged(tiles.withColumn("tile", monotonically_increasing_id())).selectExpr(
        "tile",
        "one = other AS is_shared",
        "one != other OR block_a != block_b AS across",
        "stack(2, 0, one, block_a, a.last, 1, other, block_b, b.first)"
        " AS (side, fingerprint, block, spared)",
    )
    members = sides.join(lines, ["fingerprint", "block"]).filter(
        "across OR root != spared"
    )
    return members.drop("block", "spared")


def _find_tile_links(
    members: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Find similar pairs across components. Each text is shuffled once per tile, not per pair.

    Lines that share several fingerprints are compared only under the smallest. Long lines that
    merely quote the same passage also share keys; SimHash distance prunes most of these pairs when
    neither line has a match yet.
    """
    shared = collect_set(when(col("is_shared"), col("fingerprint"))).alias("shared")
    line_details = members.groupBy("place").agg(shared).join(texts, "place")
    smaller_fingerprints = F.filter("shared", lambda x: x < col("fingerprint"))
    rows = members.join(line_details, "place").withColumn(
        "smaller", smaller_fingerprints
    )
    rows = staged(rows.drop("shared", "fingerprint"), compression="zstd").hint("merge")

    hamming_distance = zeroifnull(expr("bit_count(a.prose_print ^ b.prose_print)"))
    is_smallest_shared_key = ~arrays_overlap("a.smaller", "b.smaller")
    is_key_candidate = (
        hamming_distance <= estimate_hamming_radius(min_similarity)
    ) & is_smallest_shared_key
    min_length = floor(greatest("a.length", "b.length") * min_similarity)
    is_candidate = (
        expr("if(a.across, a.root != b.root, a.root < b.root)")
        & (least("a.length", "b.length") >= min_length)
        & (~col("a.is_shared") | is_key_candidate)
    )
    is_match = is_candidate & is_similar(col("a.line"), col("b.line"), min_similarity)
    pairs = (
        rows.filter("side = 0")
        .alias("a")
        .join(rows.filter("side = 1").alias("b"), "tile")
    )
    return _canonicalise_pairs(
        pairs.filter(is_match).selectExpr("a.place AS one", "b.place AS other")
    )


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = [least(*pairs.columns).alias("a"), greatest(*pairs.columns).alias("b")]
    return pairs.select(*endpoints).filter("a != b").distinct()


def _filter_text_lines(lines: Column, retained_indices: Column) -> Column:
    """Return ``row`` with its text reduced to wordless lines and those at ``retained_indices``."""
    wordless_indices = array_compact(
        transform(lines, lambda line, i: when(~_has_word(line), i))
    )
    indices = sort_array(concat(wordless_indices, coalesce(retained_indices, array())))

    def rebuild_row(retained_lines: Column) -> Column:
        row = col("row").withField("text", array_join(retained_lines, "\n"))
        return row.withField(
            "lines_removed", zeroifnull(size(lines) - size(retained_lines))
        )

    return let(transform(indices, lambda i: lines[i]), rebuild_row)
