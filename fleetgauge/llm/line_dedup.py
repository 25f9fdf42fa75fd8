"""Deduplicate runs of lines, such as menus, footers and pasted passages, keeping the first copy.

Lines are split on line feeds and compared exactly, ignoring blank lines. Occurrences are ordered by
doc_id, then by position within the document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id_from_key,
    key_columns,
    unique_column_name,
    with_findings,
)
from fleetgauge.llm.suffix_array import longest_previous_factors
from fleetgauge.session import materialize

# Shorter runs may repeat by chance, so they count only if they contain a boilerplate line.
MIN_RUN_CHARS = 30

# A short line is boilerplate if its count exceeds this baseline plus factor * expected count.
_CHANCE_COPIES, _CHANCE_FACTOR = 3, 5
# Minimum denominator for word frequencies, since every word looks common in a tiny corpus.
_MIN_CORPUS_WORDS = 1000


def find_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Return the maximal runs of lines that have an earlier occurrence and meet the minimum size.

    `min_chars` does not apply to runs containing a line that repeats far more often than by chance.
    Output columns are `doc_id`, zero-based `first_line` and `last_line`, and the run's `n_lines`
    and `n_chars`, excluding blank lines and line feeds. Runs may overlap.
    """
    return (
        _compute_repeated_runs(docs, min_chars, min_lines)
        .select(doc_id_from_key(), "*")
        .drop(*DOC_KEY_COLUMNS)
    )


def dedupe_lines(
    docs: DataFrame,
    min_chars: int = MIN_RUN_CHARS,
    min_lines: int = 1,
    count_column: str | None = "n_lines_removed",
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text` and count the removed lines.

    This removes later occurrences of long lines and of short boilerplate such as headers, footers
    and licence lines, along with blank lines inside a run. A short line that could repeat by chance
    is removed only as part of a qualifying run.

    No rows are dropped: a fully duplicated text becomes empty, and a null text stays null. Rows
    with the same doc_id and text are treated as one document, not as duplicates of each other.
    Different texts with the same id are ordered by hash, and null ids sort last.
    """
    line_numbers = F.flatten(
        F.collect_list(F.sequence("first_line", "last_line"))
    ).alias("numbers")
    lines_to_remove = materialize(
        _compute_repeated_runs(docs, min_chars, min_lines)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(line_numbers)
    )
    lines_col = unique_column_name(docs, "lines")
    removed_col = unique_column_name(docs, "gone")

    def build_temp_columns(finding: Column) -> dict[str, Column]:
        return {
            lines_col: F.when(finding.isNotNull(), F.split("text", "\n")),
            removed_col: F.array_distinct(finding["numbers"]),
        }

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), removed_col
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get(lines_col, index)), "\n"
    )
    output_columns = {"text": F.coalesce(deduped_text, "text")}
    if count_column:
        output_columns[count_column] = F.coalesce(
            F.array_size(removed_col), F.lit(0)
        ).cast("long")
    return (
        with_findings(docs, lines_to_remove, build_temp_columns)
        .withColumns(output_columns)
        .drop(lines_col, removed_col)
    )


def _compute_repeated_runs(
    docs: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    candidates = _find_candidate_runs(docs, min_chars)
    run_key = [*DOC_KEY_COLUMNS, "start"]
    # Deduplicate candidates before building the suffix array, and number them by first occurrence.
    distinct_candidates = candidates.groupBy("symbols").agg(
        F.min(F.struct(*run_key)).alias("place")
    )
    ordered = distinct_candidates.select("symbols", "place.*").orderBy(*run_key)
    sequences = materialize(
        ordered.withColumn("sequence", F.monotonically_increasing_id())
    )

    # A repeat with the same end as the previous one is just its suffix, so it is not maximal.
    end = F.col("offset") + F.col("repeat")
    is_maximal = end > F.lag(end, 1, 0).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    repeats = (
        longest_previous_factors(sequences)
        .filter("repeat > 0")
        .withColumn("maximal", is_maximal)
    )
    run_list = F.collect_list(
        F.struct("offset", F.col("repeat").cast("int").alias("n_lines"))
    )
    runs_by_sequence = (
        repeats.filter("maximal").groupBy("sequence").agg(run_list.alias("runs"))
    )

    first_occurrences = sequences.drop("symbols").join(
        runs_by_sequence, "sequence", "left"
    )
    full_run = F.array(
        F.struct(F.lit(0).alias("offset"), F.size("numbers").alias("n_lines"))
    )
    runs = F.when(F.col("sequence").isNull(), full_run).otherwise(F.col("runs"))

    def summarize_run(run: Column) -> Column:
        line_lengths = F.slice("sizes", run["offset"] + 1, run["n_lines"])
        boilerplate_flags = F.slice("boilerplate", run["offset"] + 1, run["n_lines"])
        return F.struct(
            F.get("numbers", run["offset"]).alias("first_line"),
            F.get("numbers", run["offset"] + run["n_lines"] - 1).alias("last_line"),
            run["n_lines"].alias("n_lines"),
            F.aggregate(line_lengths, F.lit(0), lambda acc, x: acc + x).alias(
                "n_chars"
            ),
            F.array_contains(boilerplate_flags, True).alias("has_boilerplate"),
        )

    run_summaries = candidates.join(first_occurrences, run_key, "left").select(
        *DOC_KEY_COLUMNS, F.inline(F.transform(runs, summarize_run))
    )
    is_significant = (F.col("n_chars") >= min_chars) | F.col("has_boilerplate")
    return run_summaries.filter(is_significant & (F.col("n_lines") >= min_lines)).drop(
        "has_boilerplate"
    )


def _find_candidate_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return contiguous runs of duplicated lines, with their line ids, numbers and lengths.

    A repeat cannot span a unique line, and most lines are unique. `boilerplate` flags lines shorter
    than `min_chars` that occur too often to be explained by chance.
    """
    exploded_lines = docs.select(*key_columns(), "text").select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    digests = exploded_lines.filter(F.col("line").rlike(r"\S")).select(
        *DOC_KEY_COLUMNS,
        "number",
        F.unhex(F.md5("line")).alias("digest"),
        F.length("line").alias("size"),
        F.when(F.length("line") < min_chars, F.col("line")).alias("short"),
    )
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("number")
    deduped = digests.repartition(*DOC_KEY_COLUMNS).distinct()
    lines = materialize(deduped.withColumn("position", F.row_number().over(doc_window)))
    all_counts = lines.groupBy("digest", "short").count()
    counts = materialize(all_counts.filter("count > 1 OR short IS NOT NULL"))
    boilerplate_flags = _flag_boilerplate_lines(counts.filter("short IS NOT NULL"))
    repeated = (
        counts.filter("count > 1")
        .select("digest")
        .join(boilerplate_flags, "digest", "left")
    )
    line_ids = materialize(
        repeated.fillna(False).withColumn("id", F.monotonically_increasing_id())
    )
    run_id = F.col("position") - F.row_number().over(doc_window)
    line_struct = F.struct("number", "id", "size", "boilerplate")
    sorted_lines = F.sort_array(F.collect_list(line_struct)).alias("lines")
    grouped = (
        lines.join(line_ids, "digest")
        .withColumn("stretch", run_id)
        .groupBy(*DOC_KEY_COLUMNS, "stretch")
    )
    return materialize(
        grouped.agg(sorted_lines).selectExpr(
            *DOC_KEY_COLUMNS,
            "lines[0].number AS start",
            "lines.id AS symbols",
            "lines.number AS numbers",
            "lines.size AS sizes",
            "lines.boilerplate AS boilerplate",
        )
    )


def _flag_boilerplate_lines(counts: DataFrame) -> DataFrame:
    """Return a `boilerplate` flag per `digest` of short lines with over `_CHANCE_COPIES` copies.

    A line's expected count comes from a unigram model: the other short lines with the same word
    count draw their words at random, weighted by frequency in the other distinct short lines. The
    threshold for a line of common words therefore grows with the corpus, and no line raises its own
    threshold. Case and punctuation are ignored, and a punctuation-only line counts as one word.
    """
    tokens = F.regexp_extract_all(F.lower("short"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    words = F.when(F.size(tokens) > 0, tokens).otherwise(F.array("short"))
    lines = counts.withColumn("words", words).withColumn("n_words", F.size("words"))
    exploded_words = lines.withColumn("word", F.explode("words"))
    vocabulary = materialize(
        exploded_words.groupBy("word").agg(F.count("*").alias("uses"))
    )
    total_words = max(vocabulary.agg(F.sum("uses")).first()[0] or 0, _MIN_CORPUS_WORDS)
    counts_by_length = lines.groupBy("n_words").agg(F.sum("count").alias("peers"))

    count_in_line = F.size(F.filter("words", lambda word: word == F.col("word")))
    line_prob = F.product((F.col("uses") - count_in_line) / total_words).alias("chance")
    frequent_line_words = exploded_words.filter(F.col("count") > _CHANCE_COPIES).join(
        vocabulary, "word"
    )
    line_probs = frequent_line_words.groupBy("digest", "count", "n_words").agg(
        line_prob
    )
    expected_count = (F.col("peers") - F.col("count")) * F.col("chance")
    is_boilerplate = (
        F.col("count") > _CHANCE_COPIES + _CHANCE_FACTOR * expected_count
    ).alias("boilerplate")
    return line_probs.join(F.broadcast(counts_by_length), "n_words").select(
        "digest", is_boilerplate
    )
