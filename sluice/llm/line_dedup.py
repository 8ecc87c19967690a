"""Deduplicate runs of lines within and across documents, keeping the first occurrence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.suffix_array import find_maximal_repeats
from sluice.llm.support.columns import unnest_columns, nest_columns
from sluice.llm.support.tasks import apply_arrow_udf
from sluice.operators.joins import lookup_join
from sluice.scratch import release_scratch_files, materialize_to_parquet

_WHITESPACE = " \t\r\v\f"
_DOCUMENT_COLUMNS = ["id", "content"]
_CLEANED_TEXT_TYPE = pa.struct(
    [("text", pa.binary()), ("removed", pa.list_(pa.list_(pa.int32())))]
)

# In characters. A longer token is assumed to hold several words, such as a URL or a Thai phrase.
_MAX_WORD_LENGTH = 20
_AVG_WORD_LENGTH = 5
_AVG_HAN_OR_KANA_WORD_LENGTH = 2
_HAN_OR_KANA = re.compile(
    r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def remove_repeated_runs(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 2,
    min_words: int = 8,
    boilerplate_copies: float = 7,
    boilerplate_words: int = 2,
) -> DataFrame:
    """Return every row with its text deduplicated, adding ``removed_runs`` and ``removed_lines``.

    A maximal run of lines is removed if an identical run starts earlier (ordered by id, then line)
    and it has at least ``min_lines`` lines or ``min_words`` words, or is a full duplicate of an
    earlier document. Other runs may match by chance, so only their boilerplate is removed: lines of
    at least ``boilerplate_words`` words that occur at least ``boilerplate_copies`` times in the
    corpus. Set ``boilerplate_copies`` to ``math.inf`` to disable boilerplate removal.

    Words are split on ASCII whitespace. Counts for unspaced text are estimated: one word per five
    characters for tokens longer than 20, and one word per two Chinese or Japanese characters.

    Lines are compared after trimming ASCII whitespace. Blank lines are ignored when comparing and
    counting, and are removed only inside a run. ``removed_runs`` lists (first_line, n_lines), using
    zero-based numbering over all lines of the original text.

    Texts with no such run, including nulls, are unchanged, and full duplicates become empty. Rows
    with the same id and text are treated as one document and get the same result. Other rows that
    share an id are ordered by text hash, and null ids sort first. Other columns are preserved
    unless they share a name with an output column. Run length is unbounded. Empty input returns no
    rows.
    """
    # Wrap the id in a struct to make the join null-safe.
    join_keys = {
        "id": F.struct(F.col(id_column).alias("id")),
        "content": F.xxhash64(text_column),
    }
    nested_df = nest_columns(documents, **join_keys)
    text = F.col("row")[text_column]
    lines_df = _find_duplicate_lines(
        nested_df.select(*_DOCUMENT_COLUMNS, text.alias("text")), min_lines
    )
    is_run_start = F.col("length").isNotNull()
    is_frequent = F.col("count") >= boilerplate_copies
    repeats_df = materialize_to_parquet(
        find_maximal_repeats(lines_df.select("position", "symbol", "left"))
        .join(lines_df, "position", "right")
        .filter(is_run_start | is_frequent)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.collect_list(F.when(is_run_start, F.array("line", "length"))).alias(
                "runs"
            ),
            F.collect_list(F.when(is_frequent, F.col("line"))).alias("frequent"),
        )
    )
    release_scratch_files(lines_df)
    cleaned = apply_arrow_udf(
        _RepeatedRunRemover(min_lines, min_words, boilerplate_words).cut_texts,
        "struct<text:binary,removed:array<array<int>>>",
        F.when(F.col("runs").isNotNull(), text.cast("binary")),
        "runs",
        "frequent",
    )
    removed_runs = F.transform(
        "cut.removed",
        lambda run: F.struct(run[0].alias("first_line"), run[1].alias("n_lines")),
    )
    return unnest_columns(
        lookup_join(nested_df, repeats_df, _DOCUMENT_COLUMNS, "left").withColumn(
            "cut", cleaned
        ),
        **{text_column: F.coalesce(F.col("cut.text").cast("string"), text)},
        removed_lines=F.aggregate(
            "cut.removed", F.lit(0), lambda acc, run: acc + run[1]
        ),
        removed_runs=removed_runs,
    )


def _find_duplicate_lines(texts_df: DataFrame, min_lines: int) -> DataFrame:
    """Return the lines that occur more than once, as input for the suffix array.

    A repeat cannot contain a unique line, so unique lines only terminate a sequence. ``line`` is
    the index among a document's non-blank lines, ``symbol`` is a 128-bit digest, and ``count`` is
    the number of occurrences of that digest.

    Documents with fewer than ``min_lines`` lines end in a sentinel symbol derived from the whole
    text. It never matches a real line, so a run includes it only if the document is a full
    duplicate.
    """
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    sentinel = F.concat(F.array_join("filled", "\n"), F.lit("\n"))
    is_short = (F.size("filled") > 0) & (F.size("filled") < min_lines)
    symbols = F.when(is_short, F.array_append("filled", sentinel)).otherwise(
        F.col("filled")
    )
    lines_df = materialize_to_parquet(
        texts_df.select(
            *_DOCUMENT_COLUMNS, F.array_remove(trimmed_lines, "").alias("filled")
        )
        .select(*_DOCUMENT_COLUMNS, F.posexplode(symbols).alias("line", "symbol"))
        .withColumn("symbol", F.unhex(F.md5("symbol")))
        .distinct()
    )
    duplicate_counts_df = lines_df.groupBy("symbol").count().filter(F.col("count") > 1)
    desc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(F.desc("line"))
    is_sequence_end = ~F.lag("line").over(desc_window).eqNullSafe(F.col("line") + 1)
    sequences_df = materialize_to_parquet(
        lookup_join(lines_df, duplicate_counts_df, "symbol")
        .repartitionByRange(*_DOCUMENT_COLUMNS)
        .withColumn("last", F.when(is_sequence_end, F.col("line")))
        .withColumn("left", F.min("last").over(desc_window) - F.col("line") + 1)
        .sortWithinPartitions(*_DOCUMENT_COLUMNS, "line")
        .withColumn("position", F.monotonically_increasing_id())
        .drop("last")
    )
    release_scratch_files(lines_df)
    return sequences_df


def _count_words(line: bytes) -> int:
    """Count the words in a line, estimating from character counts for unspaced text."""
    total = 0
    for token in line.split():
        text = token.decode(errors="replace")
        estimated_words = (
            len(text) // _AVG_WORD_LENGTH if len(text) > _MAX_WORD_LENGTH else 1
        )
        total += max(
            estimated_words,
            len(_HAN_OR_KANA.findall(text)) // _AVG_HAN_OR_KANA_WORD_LENGTH,
        )
    return total


@dataclass(frozen=True)
class _RepeatedRunRemover:
    """Removes repeated runs, each given as [line, length], from texts."""

    min_lines: int
    min_words: int
    boilerplate_words: int

    def cut_texts(
        self, texts: pa.Array, runs: pa.Array, frequent_lines: pa.Array
    ) -> pa.Array:
        """Return each cleaned text and its removed spans; the text is null if it has no runs."""
        rows = zip(texts.to_pylist(), runs.to_pylist(), frequent_lines.to_pylist())
        results = (
            (
                self._cut(text, doc_runs, set(doc_frequent_lines))
                if doc_runs
                else (None, [])
            )
            for text, doc_runs, doc_frequent_lines in rows
        )
        return pa.array(results, _CLEANED_TEXT_TYPE)

    def _cut(
        self, text: bytes, runs: list[list[int]], frequent_lines: set[int]
    ) -> tuple[bytes, list[list[int]]]:
        lines, spans = text.split(b"\n"), []
        for start, end in sorted(self._unwanted(lines, runs, frequent_lines)):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        for start, end in reversed(spans):
            del lines[start:end]
        return b"\n".join(lines), [[start, end - start] for start, end in spans]

    def _unwanted(
        self, lines: list[bytes], runs: list[list[int]], frequent_lines: set[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) line ranges of full duplicates, long runs and boilerplate."""
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start, length in runs:
            if start + length > len(nonblank_indices):
                yield nonblank_indices[0], nonblank_indices[-1] + 1
                continue
            run, has_enough_lines = (
                range(start, start + length),
                length >= self.min_lines,
            )
            word_counts = (
                {}
                if has_enough_lines
                else {i: _count_words(lines[nonblank_indices[i]]) for i in run}
            )
            if has_enough_lines or sum(word_counts.values()) >= self.min_words:
                yield nonblank_indices[start], nonblank_indices[run[-1]] + 1
                continue
            for line in frequent_lines.intersection(run):
                if word_counts[line] >= self.boilerplate_words:
                    yield nonblank_indices[line], nonblank_indices[line] + 1
