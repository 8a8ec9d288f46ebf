"""Exact substring deduplication (Lee et al., 2021): remove every passage that occurs earlier in the corpus.

The suffix array is sparse and distributed. Texts are split into segments around anchors, as described in
`stretches`. An anchor that occurs once can't be part of a duplicate, so most text is never shuffled. The
remaining segments are grouped by anchor, and their suffixes are sorted within each group.

A skewed anchor is salted into blocks, and each block is deduplicated independently. The remaining windows are
regrouped in the next pass under a more selective key: a longer substring shared by windows with nearby offsets.
Eventually that key is the whole window, of which each block retains one occurrence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import lengths_to_bounds, ragged_indices, pack, unpack
from smeltery.llm.corpus import KEY, KEY_SCHEMA, key_columns, select_keyed_docs, let
from smeltery.llm.steps import MaterializedTable, materialize_table
from smeltery.llm.stretches import ByteWindows, runs_by_row
from smeltery.llm.tasks import Columns, map_groups, map_slices
from smeltery.operators.joins import join_dimension
from smeltery.operators.unions import union_all
from smeltery.validation import require_columns

_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, windows int, lead int"
_NARROWING_FACTOR = 4


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 100, block_rows: int = 4096
) -> DataFrame:
    """Remove from `docs` (doc_id, text) every byte covered by a window of `min_bytes` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Texts are compared
    as UTF-8 bytes. Matches may overlap but don't cross documents, and all are found in the original input. Returns
    one row per input row with doc_id, `n_bytes`, the maximal removed `spans` (start, end) and the `kept` bytes.
    `block_rows` limits how many of an anchor's rows one task processes and does not affect the result.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Long texts are not truncated.
    Null ids sort last, texts sharing an id are ordered by hash, and rows with the same id and text count as one
    document and get the same result. Empty input gives empty output, and other columns are ignored.
    """
    content = F.col("text").cast("binary")
    return _with_duplicate_spans(
        select_keyed_docs(docs), docs, ByteWindows(min_bytes), block_rows
    ).select(
        "doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        "spans",
        _strip_spans(content, F.col("spans")).cast("binary").alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, block_rows: int = 4096
) -> DataFrame:
    """Return `docs` with all columns preserved and the text deduplicated as in `remove_duplicate_spans`.

    Characters only partly covered by a span are retained, so the text remains valid UTF-8. `n_chars` is updated
    if present. Documents whose entire text is removed are dropped; those without duplicates are unchanged.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    with_spans = _with_duplicate_spans(
        docs.select(*key_columns(), F.struct("*").alias("row")),
        docs,
        ByteWindows(min_bytes),
        block_rows,
    )
    content = F.col("row.text").cast("binary")

    def is_continuation_byte(offset: Column) -> Column:
        return F.substring(content, offset + 1, F.lit(1)).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    def find_char_boundary(offset: Column, step: int) -> Column:
        """Return the nearest UTF-8 character boundary in the direction of `step`."""
        return F.coalesce(
            *[
                F.when(
                    ~is_continuation_byte(offset + step * distance),
                    offset + step * distance,
                )
                for distance in range(4)
            ]
        )

    aligned_spans = F.transform(
        "spans",
        lambda span: _span(
            find_char_boundary(span["start"], 1), find_char_boundary(span["end"], -1)
        ),
    )
    remaining_text = let(
        F.filter(aligned_spans, lambda span: span["start"] < span["end"]),
        lambda spans: _strip_spans(content, spans),
    )
    stripped_df = with_spans.withColumn(
        "left", F.when(F.size("spans") > 0, remaining_text)
    )
    updated_row = F.col("row").withField("text", F.col("left"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("left").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = F.when(F.col("left").isNull(), F.array("row")).when(
        F.col("left") != "", F.array(updated_row)
    )
    return stripped_df.select(F.inline(output_rows))


def _with_duplicate_spans(
    keyed_df: DataFrame, docs: DataFrame, windows: ByteWindows, block_rows: int
) -> DataFrame:
    """Join the duplicate `spans` found in `docs` onto `keyed_df` by `KEY`."""
    texts = (
        select_keyed_docs(docs)
        .select(*KEY, F.col("text").cast("binary"))
        .filter(F.length("text") >= windows.length)
    )
    unique_texts, exact_duplicates = _split_exact_duplicates(texts, windows)
    duplicate_runs = union_all(
        [exact_duplicates, *_find_duplicate_windows(unique_texts, windows, block_rows)]
    )
    covered = _span(
        F.col("start"), F.col("start") + F.col("windows") + windows.length - 1
    )
    spans = duplicate_runs.groupBy(*KEY).agg(
        let(F.sort_array(F.collect_list(covered)), _merge_spans).alias("spans")
    )
    return keyed_df.join(spans, KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _split_exact_duplicates(
    texts: DataFrame, windows: ByteWindows
) -> tuple[DataFrame, DataFrame]:
    """Return the first document for each distinct text, and window runs covering each later duplicate in full."""
    hashed_texts = texts.select(
        *KEY,
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.length("text").alias("bytes"),
    )
    digests = materialize_table(hashed_texts.distinct(), "digests").rows
    groups = digests.groupBy("digest").agg(
        F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("copies")
    )
    group_members = materialize_table(
        groups.filter("copies > 1"), "originals"
    ).looked_up_by(digests, ["digest"])
    all_windows = [
        F.lit(0).alias("start"),
        (F.col("bytes") - windows.length + 1).alias("windows"),
    ]
    duplicates = materialize_table(
        group_members.filter(F.struct(*KEY) != F.col("first")).select(
            *KEY, *all_windows
        ),
        "copies",
    )
    return texts.join(duplicates.for_join(), KEY, "left_anti"), duplicates.rows


def _find_duplicate_windows(
    texts: DataFrame, windows: ByteWindows, block_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of duplicate window runs: `KEY`, the first window's `start`, and the number of `windows`."""

    def split_into_segments(batch: pa.RecordBatch) -> Columns:
        columns = windows.stretches(batch["text"])
        return (
            columns
            | {name: batch[name].take(columns["text"]) for name in KEY}
            | {"is_repeat": columns["is_repeat"] > 0}
        )

    anchored = materialize_table(
        map_slices(
            texts,
            split_into_segments,
            f"{_SEGMENT_SCHEMA}, anchor long, is_repeat boolean",
        ),
        "anchors",
    )
    yield materialize_table(
        anchored.rows.filter("is_repeat").select(*KEY, "start", "windows"), "periodic"
    ).rows

    candidates = _with_block_counts(
        anchored.rows.filter("NOT is_repeat").drop("is_repeat"), block_rows
    )
    segment = F.struct("start", "windows", "lead", "anchor", "blocks")
    candidates_by_doc = materialize_table(
        candidates.groupBy(*KEY).agg(F.collect_set(segment).alias("stretches")),
        "shared-anchors",
    )
    anchored.discard()
    content = F.substring(
        "text", F.col("start") + 1, F.col("windows") + windows.length - 1
    )
    segments = texts.join(candidates_by_doc.rows, KEY).select(
        *KEY, "text", F.inline("stretches")
    )
    segments = segments.withColumn("content", content).drop("text")

    width = windows.offsets
    while True:
        width = max(width // _NARROWING_FACTOR, 1)
        pass_result = _sort_blocks(segments, windows, width)
        yield pass_result.rows.filter("content IS NULL").select(
            *KEY, "start", "windows"
        )
        if not pass_result.measured["undecided"]:
            return
        # Windows whose anchor offsets fall in the same bucket of size `width` share the bytes around the anchor.
        refined_key = F.substring(
            "content", F.col("lead") % width + 1, F.lit(windows.length - width + 1)
        )
        anchor = F.xxhash64(F.floor(F.col("lead") / width), refined_key)
        segments = _with_block_counts(
            pass_result.rows.filter("content IS NOT NULL").withColumn("anchor", anchor),
            block_rows,
        )


def _with_block_counts(segments: DataFrame, block_rows: int) -> DataFrame:
    """Return the segments whose `anchor` occurs more than once, with the number of `blocks` that anchor needs."""
    anchor_counts = segments.groupBy("anchor").count().filter("count > 1")
    block_counts = anchor_counts.select(
        "anchor", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")
    )
    return join_dimension(
        segments, materialize_table(block_counts, "anchor-counts").rows, ["anchor"]
    )


def _sort_blocks(
    segments: DataFrame, windows: ByteWindows, width: int
) -> MaterializedTable:
    """Find the runs of duplicate windows in each block, which are returned with null `content`.

    For anchors split across several blocks, the remaining windows are returned with `content` for the next pass.
    """

    def classify_windows(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Columns]:
        ids, hashes, start, lead = (
            batch[name].to_numpy() for name in (*KEY, "start", "lead")
        )
        is_present, is_duplicate = windows.repeated(batch["content"], lead, bounds)
        # Duplicate rows of the same document are adjacent and must not count as matches of each other.
        is_same_segment = np.append(
            False, (np.diff(ids) == 0) & (np.diff(hashes) == 0) & (np.diff(start) == 0)
        )
        is_present[is_same_segment] = is_duplicate[is_same_segment] = False

        def build_run_columns(
            row: np.ndarray, offset: np.ndarray, count: np.ndarray, content: pa.Array
        ) -> Columns:
            position_columns = {
                "start": start[row] + lead[row] - offset,
                "windows": count,
                "lead": offset,
            }
            return {
                "id_key": ids[row],
                "text_key": hashes[row],
                **position_columns,
                "content": content,
            }

        row, offset, count = runs_by_row(is_duplicate, windows.offsets)
        yield build_run_columns(row, offset, count, pa.nulls(len(row)))

        row, offset, count = runs_by_row(
            is_present & ~is_duplicate & (batch["blocks"].to_numpy() > 1)[:, None],
            width,
        )
        data, content_bounds = unpack(batch["content"])
        sizes = count + windows.length - 1
        run_index, byte_index = ragged_indices(sizes)
        yield build_run_columns(
            row,
            offset,
            count,
            pack(
                data[
                    (content_bounds[row] + lead[row] - offset)[run_index] + byte_index
                ],
                lengths_to_bounds(sizes),
            ),
        )

    salted_df = segments.withColumn(
        "block", F.pmod(F.hash(*KEY, "start"), F.col("blocks"))
    ).drop("windows")
    classified_df = map_groups(
        salted_df,
        ["anchor", "block"],
        [*KEY, "start"],
        classify_windows,
        f"{_SEGMENT_SCHEMA}, content binary",
    )
    return materialize_table(classified_df, "repeats", undecided=F.count("content"))


def _merge_spans(covered: Column) -> Column:
    """Merge sorted spans that touch or overlap. They come from disjoint window runs, so their ends are sorted too."""

    def has_gap_before(index: Column) -> Column:
        return ~(
            F.get(covered, index)["start"] <= F.get(covered, index - 1)["end"]
        ).eqNullSafe(True)

    first_spans = F.filter(covered, lambda _, index: has_gap_before(index))
    last_spans = F.filter(covered, lambda _, index: has_gap_before(index + 1))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: _span(first["start"], last["end"])
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _strip_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside sorted `spans` into a string. Spark's casts and `concat_ws` preserve any bytes."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return F.substring(data, start + 1, end - start).cast("string")

        return F.concat_ws(
            "", F.transform(F.array_append(spans["start"], F.length(data)), extract_gap)
        )

    return let(content, concat_gaps)
