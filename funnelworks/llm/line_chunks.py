"""Deduplicate runs of lines across a corpus, using only Spark's built-in functions.

Content-defined chunking splits texts at local minima of a rolling hash over their line hashes. A
boundary depends only on nearby lines, so a block shared by two texts is split the same way
regardless of its position. Boundaries are never adjacent, so no chunk is a single line.
"""

from pyspark.sql import DataFrame

from funnelworks.llm.documents import (
    DOC_KEY,
    DOC_REPARTITION_OPTIONS,
    join_results,
    select_with_key,
)
from funnelworks.operators.joins import lookup_join
from funnelworks.operators.relational import (
    aggregate,
    project_without_pushdown,
    project,
)
from funnelworks.scratch import Scratch

WINDOW_LINES = 2
MIN_CHUNK_LINES = 2

_LINES_SQL = r"split(text, '\n')"
_NOT_BLANK_SQL = r"btrim(lines[place], ' \t\r') <> ''"


def _rolling_hash_sql(window: int) -> str:
    """Build SQL for the cyclic polynomial hash of the ``window`` entries of ``hashes`` ending at index ``n``."""
    lagged = (f"coalesce(get(hashes, n - {lag}), 0L)" for lag in range(1, window))
    rotated = (
        f"(shiftleft({h}, {lag}) | shiftrightunsigned({h}, {64 - lag}))"
        for lag, h in enumerate(lagged, 1)
    )
    return " ^ ".join(["hashes[n]", *rotated])


def _chunk_boundary_sql(min_lines: int) -> str:
    """Build a SQL predicate for a chunk boundary at index ``n``: a local hash minimum away from both ends of the text."""
    comparisons = (
        f"get(rolling, n) < get(rolling, n {sign} {offset})"
        for offset in range(1, min_lines)
        for sign in "-+"
    )
    return f"n BETWEEN {min_lines} AND size(rolling) - {min_lines} AND {' AND '.join(comparisons)}"


def line_chunks(
    docs: DataFrame, window: int = WINDOW_LINES, min_lines: int = MIN_CHUNK_LINES
) -> DataFrame:
    """Return one row per chunk, with its ``DOC_KEY``, ``fingerprint`` and line range (``chunk``).

    Blank lines do not affect boundaries. A chunk's content is the ``n_lines`` lines starting at the
    zero-based line ``first``. Trailing blank lines up to the next chunk (``until``) are kept or removed with it.
    """
    if not 1 <= window <= 64 or min_lines < 2:
        raise ValueError("the window must span 1 to 64 lines, and a chunk at least 2")
    lines = project_without_pushdown(
        select_with_key(docs, "text"), *DOC_KEY, lines=_LINES_SQL
    )
    non_blank = project_without_pushdown(
        lines,
        *DOC_KEY,
        "lines",
        filled=f"filter(sequence(0, size(lines) - 1), place -> {_NOT_BLANK_SQL})",
    )
    non_blank = non_blank.where(f"size(filled) >= {min_lines}")
    line_hashes = project_without_pushdown(
        non_blank,
        *DOC_KEY,
        "filled",
        total="size(lines)",
        hashes="transform(filled, place -> xxhash64(lines[place]))",
    )
    rolling_hashes = project_without_pushdown(
        line_hashes,
        "*",
        rolling=f"transform(hashes, (hash, n) -> {_rolling_hash_sql(window)})",
    )
    boundaries = project_without_pushdown(
        rolling_hashes,
        "*",
        cuts=f"filter(sequence(0, size(filled)), n -> n IN (0, size(filled)) OR {_chunk_boundary_sql(min_lines)})",
    )
    chunks_sql = """
        transform(slice(cuts, 2, size(cuts)), (stop, n) -> struct(
            xxhash64(slice(hashes, cuts[n] + 1, stop - cuts[n])) AS fingerprint,
            struct(
                filled[cuts[n]] AS first,
                filled[stop - 1] - filled[cuts[n]] + 1 AS n_lines,
                coalesce(get(filled, stop), total) AS until
            ) AS chunk
        ))
    """
    return boundaries.selectExpr(*DOC_KEY, f"inline({chunks_sql})")


def _find_candidate_chunks(docs: DataFrame, window: int, min_lines: int) -> DataFrame:
    """Return each document's chunks whose fingerprint occurs more than once in the corpus."""
    with Scratch(docs.sparkSession, "line-chunks") as scratch:
        chunks = scratch.store(line_chunks(docs, window, min_lines))
        counts = aggregate(chunks, ["fingerprint"], copies="count(*)")
        repeated = scratch.store(counts.where("copies > 1").drop("copies"))
        candidates = lookup_join(
            chunks, repeated, ["fingerprint"], "left_semi", **DOC_REPARTITION_OPTIONS
        )
        return scratch.keep(
            aggregate(candidates, DOC_KEY, suspects="array_sort(collect_set(chunk))")
        )


def _find_first_occurrences(docs_with_candidates: DataFrame) -> DataFrame:
    """Return each document's candidate chunks that are the first occurrence of their exact content in the corpus."""
    lines = project_without_pushdown(
        docs_with_candidates.where("suspects IS NOT NULL"),
        *DOC_KEY,
        "suspects",
        lines=_LINES_SQL,
    )
    content_sql = (
        r"array_join(slice(lines, chunk.first + 1, chunk.n_lines), '\n') AS content"
    )
    chunks = lines.selectExpr(
        *DOC_KEY,
        f"inline(transform(suspects, chunk -> struct(chunk AS chunk, {content_sql})))",
    )
    first_occurrences = aggregate(
        chunks,
        ["xxhash64(content)", "content"],
        owner="min(struct(doc, version, chunk))",
    )
    return aggregate(
        first_occurrences.select("owner.*"), DOC_KEY, originals="collect_list(chunk)"
    )


def _deduplicate_chunks(docs: DataFrame, window: int, min_lines: int) -> DataFrame:
    """Return each document's deduplicated ``text`` and removal counts. Comparing and rewriting share one text shuffle."""
    texts = select_with_key(docs, "text").repartition(*DOC_KEY).dropDuplicates(DOC_KEY)
    docs_with_candidates = texts.join(
        _find_candidate_chunks(docs, window, min_lines), DOC_KEY, "left"
    )
    docs_with_removals = project_without_pushdown(
        docs_with_candidates.join(
            _find_first_occurrences(docs_with_candidates), DOC_KEY, "left"
        ),
        *DOC_KEY,
        "text",
        lines=f"IF(suspects IS NULL, NULL, {_LINES_SQL})",
        gone="coalesce(array_except(suspects, originals), suspects, array())",
    )
    start_sql = "coalesce(get(gone, n - 1).until, 0)"
    retained_lines_sql = f"slice(lines, {start_sql} + 1, coalesce(get(gone, n).first, size(lines)) - {start_sql})"
    retained_text_sql = rf"array_join(flatten(transform(sequence(0, size(gone)), n -> {retained_lines_sql})), '\n')"
    return project(
        docs_with_removals,
        *DOC_KEY,
        text=f"IF(size(gone) = 0, text, {retained_text_sql})",
        n_removed_chunks="bigint(size(gone))",
        n_removed_lines="aggregate(gone, 0L, (total, chunk) -> total + chunk.until - chunk.first)",
    )


def remove_repeated_chunks(
    docs: DataFrame, *, window: int = WINDOW_LINES, min_lines: int = MIN_CHUNK_LINES
) -> DataFrame:
    """Remove duplicate chunks from each row's ``text``, and add ``n_removed_chunks`` and ``n_removed_lines``.

    Fingerprints only identify candidates; duplicates must match byte for byte. The occurrence with the
    smallest ``doc_id`` (nulls last) is kept, and within a text the earliest one. Chunks have at least
    ``min_lines`` lines, so null, empty and single-line texts are unchanged, as are the lines at the
    edges of a shared block. A text becomes empty if all its chunks are removed. Texts are never
    truncated. Duplicate rows count as one document and all get the same result. The new columns
    replace existing columns of the same name. Empty input returns no rows.
    """
    return join_results(docs, _deduplicate_chunks(docs, window, min_lines))


def drop_repeated_chunks(
    docs: DataFrame, *, window: int = WINDOW_LINES, min_lines: int = MIN_CHUNK_LINES
) -> DataFrame:
    """Deduplicate like ``remove_repeated_chunks``, but add no columns and drop rows that the removal leaves blank."""
    results = _deduplicate_chunks(docs, window, min_lines)
    flagged = project_without_pushdown(
        results,
        *DOC_KEY,
        "text",
        emptied=r"n_removed_chunks > 0 AND btrim(text, ' \t\r\n') = ''",
    )
    return join_results(docs, flagged.where("NOT emptied").drop("emptied"), "inner")
