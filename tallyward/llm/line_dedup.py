"""Exact and fuzzy line deduplication across a corpus.

Two lines are within k edits only if deleting at most k words from each gives the same *deletion variant* (Bocek
et al., "Fast Similarity Search in Large Dictionaries", 2007). Variant hashes serve as join keys to find
candidate pairs, each pair is verified by word-level edit distance, and the earliest line is retained.

Three optimizations keep the join small without missing a match. Exact duplicates are removed first. A line
emits variants only if another line shares one of its k + 1 segments, since k edits cannot change them all.
Finally, among lines that produce a variant through the same deletions, only the earliest is joined against,
so a template with millions of instances yields one candidate per line.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from tallyward.functions.expressions import named_columns
from tallyward.llm.frames import (
    NOT_SPACE,
    with_columns_evaluated_once,
    wrap_rows_with_key,
    select_keyed_texts,
    limit_arrow_batches,
    with_ordered_id,
    find_duplicate_values,
)
from tallyward.llm.hashing import (
    WordHashes,
    hash_words,
    mix64,
    prefix_sums,
    concat_ranges,
    salt_hashes,
    split_batches,
)
from tallyward.operators.relational import broadcast_if_small, first_per_key
from tallyward.sources.scratch import Stage, materialize, staging

_LINE_ORDER = ["doc_id IS NULL", "doc_id", "row_key", "line_no"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Line matching settings. Lines match if their word-level edit distance is at most ``max_edits``.

    Lines with fewer than ``min_words`` words must match exactly, since a single edit would change too much of
    them. A line of n words has about ``n ** max_edits`` deletion variants.
    """

    max_edits: int = 1
    min_words: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("max_edits must be at least 0 and less than min_words.")


def dedup_lines(
    documents: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, the remaining ``text``, ``n_lines`` and ``removed_lines`` per input row.

    Lines are split on ``\\n`` and numbered from 0. Words are split on ASCII whitespace and are case-sensitive.
    A line is removed if it matches any earlier line, even one that is itself removed. Lines are ordered by
    ``doc_id`` (nulls last), then by line number; different texts with the same id are ordered by hash. Blank
    lines and null texts are preserved. Rows with the same id and text count as one document and get the same result.
    """
    return _apply_line_dedup(documents.select("doc_id", "text"), matching).select(
        *named_columns(
            doc_id="bigint(document.doc_id)",
            text="remainder",
            n_lines="bigint(size(lines))",
            removed_lines="array_except(transform(lines, (line, number) -> number), staying)",
        )
    )


def drop_duplicate_lines(
    documents: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return full rows with ``text`` deduplicated as in :func:`dedup_lines`, dropping rows that lose all their words."""
    deduped = _apply_line_dedup(documents, matching).filter(
        "kept IS NOT NULL OR size(staying) = size(lines)"
    )
    return deduped.select(
        col("document").withField("text", col("remainder")).alias("document")
    ).select("document.*")


def within_edit_distance(
    left: Sequence[bytes], right: Sequence[bytes], max_edits: int
) -> bool:
    """Return whether the edit distance between two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_idx = next(
        (
            i
            for i, (left_word, right_word) in enumerate(zip(left, right))
            if left_word != right_word
        ),
        None,
    )
    if mismatch_idx is None or max_edits == 0:
        return mismatch_idx is None
    return any(
        within_edit_distance(
            left[mismatch_idx + a :], right[mismatch_idx + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _apply_line_dedup(documents: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return each ``document`` with its ``lines``, retained line numbers (``staying``) and new text (``remainder``)."""
    df = wrap_rows_with_key(documents).join(
        _find_retained_lines(select_keyed_texts(documents), matching), "row_key", "left"
    )
    df = with_columns_evaluated_once(
        df, lines=r"coalesce(split(document.text, '\n'), array())"
    )
    blank_lines_expr = f"transform(lines, (line, number) -> if(line RLIKE r'{NOT_SPACE}', NULL, number))"
    df = with_columns_evaluated_once(
        df,
        staying=f"sort_array(concat(coalesce(kept, array()), array_compact({blank_lines_expr})))",
    )
    deduped_text_expr = r"array_join(transform(staying, number -> lines[number]), '\n')"
    return df.select(
        "*",
        *named_columns(
            remainder=f"if(document.text IS NULL, NULL, {deduped_text_expr})"
        ),
    )


def _find_retained_lines(texts: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return the line numbers of the retained non-blank lines (``kept``) for each ``row_key``."""
    schema = "row_key string, doc_id long, line_no int, digest long, checksum long, segments array<long>"
    limit_arrow_batches(texts.sparkSession)
    with staging(texts.sparkSession) as stage:
        lines = texts.mapInArrow(partial(_hash_lines, matching), schema)
        distinct_lines = stage(
            first_per_key(lines, ["digest", "checksum"], _LINE_ORDER).drop(
                "digest", "checksum"
            )
        )
        near_duplicates = _find_near_duplicate_lines(
            _find_candidate_lines(texts, distinct_lines, stage), matching
        )
        retained_lines = distinct_lines.join(
            broadcast_if_small(near_duplicates), ["row_key", "line_no"], "left_anti"
        )
        return materialize(
            retained_lines.groupBy("row_key").agg(
                *named_columns(kept="collect_list(line_no)")
            )
        )


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, stage: Stage
) -> DataFrame:
    """Return the lines that share a segment with another line, with their ``text`` and ``rank`` (earliest first)."""
    segments = distinct_lines.select(
        "row_key", "line_no", explode("segments").alias("segment")
    )
    shared_segments = segments.join(
        broadcast_if_small(
            find_duplicate_values(segments, "segment").select("segment")
        ),
        "segment",
    )
    line_numbers = shared_segments.groupBy("row_key").agg(
        *named_columns(numbers="collect_set(line_no)")
    )
    split_texts = with_columns_evaluated_once(
        texts.join(broadcast_if_small(line_numbers), "row_key"),
        lines=r"split(text, '\n')",
    )
    explode_expr = "inline(transform(numbers, number -> named_struct('line_no', number, 'text', lines[number])))"
    lines = first_per_key(
        split_texts.selectExpr("row_key", "doc_id", explode_expr),
        ["row_key", "line_no"],
        ["line_no"],
    )
    return stage(with_ordered_id(lines, "rank", [expr(key) for key in _LINE_ORDER]))


def _find_near_duplicate_lines(
    candidates: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Return the ``row_key`` and ``line_no`` of each candidate line that matches an earlier one."""
    variants = candidates.select("rank", "text").mapInArrow(
        partial(_emit_variants, matching), "rank long, variant long, deletions long"
    )
    shared_keys = broadcast_if_small(
        find_duplicate_values(variants, "variant").select("variant")
    )
    shared_variants = materialize(variants.join(shared_keys, "variant"))
    earliest_ranks = (
        shared_variants.groupBy("variant", "deletions")
        .agg(*named_columns(earlier="min(rank)"))
        .drop("deletions")
    )
    pairs = shared_variants.join(broadcast_if_small(earliest_ranks), "variant").filter(
        "earlier < rank"
    )
    text_pairs = candidates.join(
        pairs.select("rank", "earlier").distinct(), "rank"
    ).join(
        candidates.select(*named_columns(earlier="rank", earlier_text="text")),
        "earlier",
    )
    return text_pairs.select("row_key", "line_no", "text", "earlier_text").mapInArrow(
        partial(_verify_candidate_pairs, matching), "row_key string, line_no int"
    )


def _shifted_prefix_sums(words: WordHashes, shift: int) -> np.ndarray:
    """Return prefix sums whose differences hash word spans as if they were ``shift`` positions earlier in the line."""
    return prefix_sums(
        salt_hashes(
            words.hashes,
            concat_ranges(np.full_like(words.counts, -shift), words.counts),
        )
    )


def _hash_lines(
    matching: LineDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per non-blank line with its location, 128-bit hash and segment keys."""
    for batch in split_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        line_counts = pc.list_value_length(lines).to_numpy().astype(np.int64)
        words = hash_words(lines.flatten())
        parent_indices = pc.list_parent_indices(lines)
        columns = {
            "row_key": batch["row_key"].take(parent_indices),
            "doc_id": batch["doc_id"].take(parent_indices),
            "line_no": concat_ranges(np.zeros_like(line_counts), line_counts).astype(
                np.int32
            ),
            "digest": np.diff(_shifted_prefix_sums(words, 0)[words.bounds]).view(
                np.int64
            ),
            "checksum": np.diff(_shifted_prefix_sums(words, 1)[words.bounds]).view(
                np.int64
            ),
            "segments": _segment_keys(words, matching),
        }
        yield pa.record_batch(columns).filter(pa.array(words.counts > 0))


def _segment_keys(words: WordHashes, matching: LineDedupConfig) -> pa.ListArray:
    """Compute blocking keys such that any two matching lines share at least one.

    The shorter line is split into ``max_edits + 1`` segments. The longer line contains one of them unchanged,
    shifted by no more than the edits on either side of it allow (Li et al., "Pass-Join", 2011).
    """
    max_edits = matching.max_edits
    is_eligible = words.counts >= matching.min_words
    starts = words.bounds[:-1][is_eligible]
    counts = words.counts[is_eligible]
    sums = {
        shift: _shifted_prefix_sums(words, shift)
        for shift in range(-(max_edits // 2), max_edits + 1)
    }
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_counts = counts - length_diff
        for segment in range(max_edits + 1):
            begin, end = (
                starts + shorter_counts * boundary // (max_edits + 1)
                for boundary in (segment, segment + 1)
            )
            remaining_edits = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining_edits),
                min(segment, length_diff + remaining_edits) + 1,
            ):
                shifted_begin, shifted_end = (
                    np.clip(position + shift, starts, starts + counts)
                    for position in (begin, end)
                )
                keys.append(
                    salt_hashes(
                        sums[shift][shifted_end] - sums[shift][shifted_begin],
                        shorter_counts,
                    )
                )
    offsets = prefix_sums(is_eligible.astype(np.int32) * len(keys))
    return pa.ListArray.from_arrays(
        offsets, np.stack(keys, axis=1).ravel().view(np.int64)
    )


def _emit_variants(
    matching: LineDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per line and distinct ``variant``, with a combined hash of the ``deletions`` that produce it."""
    for batch in split_batches(batches, 64 * 1024):
        line_idx, variant_hashes, deletion_hashes = map(
            np.concatenate,
            zip(*_generate_deletion_variants(hash_words(batch["text"]), matching)),
        )
        group_keys = salt_hashes(variant_hashes, line_idx)
        order = np.argsort(group_keys)
        group_starts = np.flatnonzero(
            np.concatenate([[True], np.diff(group_keys[order]) != 0])
        )
        yield pa.record_batch(
            {
                "rank": batch["rank"].take(line_idx[order[group_starts]]),
                "variant": variant_hashes[order[group_starts]].view(np.int64),
                "deletions": np.add.reduceat(
                    mix64(deletion_hashes)[order], group_starts
                ).view(np.int64),
            }
        )


def _generate_deletion_variants(
    words: WordHashes, matching: LineDedupConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield line indices, variant hashes and hashes of the deleted positions for 0 to ``max_edits`` deletions."""
    line_idx = np.arange(len(words.counts))
    suffix_start = words.bounds[:-1]
    prefix_hashes, deletion_hashes = np.zeros((2, len(line_idx)), np.uint64)
    for n_deleted in range(matching.max_edits + 1):
        sums = _shifted_prefix_sums(words, n_deleted)
        line_end = words.bounds[line_idx + 1]
        yield line_idx, prefix_hashes + sums[line_end] - sums[
            suffix_start
        ], deletion_hashes
        if n_deleted < matching.max_edits:
            delete_idx = concat_ranges(suffix_start, line_end - suffix_start)
            parent_idx = np.repeat(np.arange(len(line_idx)), line_end - suffix_start)
            prefix_hashes = (
                prefix_hashes[parent_idx]
                + sums[delete_idx]
                - sums[suffix_start[parent_idx]]
            )
            line_idx = line_idx[parent_idx]
            suffix_start = delete_idx + 1
            deletion_hashes = salt_hashes(
                deletion_hashes[parent_idx], suffix_start - words.bounds[line_idx]
            )


def _verify_candidate_pairs(
    matching: LineDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            *(
                batch[name].cast(pa.large_binary()).to_pylist()
                for name in ("text", "earlier_text")
            )
        )
        is_match = [
            within_edit_distance(line.split(), earlier_line.split(), matching.max_edits)
            for line, earlier_line in pairs
        ]
        yield batch.select(["row_key", "line_no"]).filter(
            pa.array(is_match, pa.bool_())
        )
