"""Read CSV files of any size in parallel splits, with the same results as parsing CSV text in a column.

Files with one well-formed record per line use Spark's CSV reader. It would drop or corrupt records in other
files, so those are read as text and records with multiline quoted values are reassembled from their lines.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.csv_text import (
    has_unclosed_quote,
    first_record,
    is_plain_line,
    split_fields,
)
from tillstar.operators.joins import skew_join


def read_lines(reader: DataFrameReader, patterns: list[str]) -> DataFrame:
    """Read each LF-delimited ``line`` with its file ``address``. ``part`` (split offset) and ``number`` give the order."""
    return reader.text(patterns, lineSep="\n").select(
        F.col("_metadata.file_path").alias("address"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("line"),
    )


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return the ``first`` non-empty line per file ``address``, and whether all its lines are ``plain``."""
    position = F.when(_is_non_empty_line(), F.struct("part", "number"))
    # collect_set makes Spark use hash aggregation; otherwise it would sort all lines.
    all_plain = ~F.array_contains(F.collect_set(is_plain_line(F.col("line"))), False)
    return lines_df.groupBy("address").agg(
        F.min_by("line", position).alias("first"), all_plain.alias("plain")
    )


def read_single_line_records(
    reader: DataFrameReader, patterns: list[str], num_fields: int
) -> DataFrame:
    """Read ``address`` and ``fields`` per data record, reparsing the raw text if the field count differs."""
    field_names = [f"field_{index}" for index in range(num_fields)]
    records_df = (
        reader.schema(", ".join(f"{name} string" for name in [*field_names, "uneven"]))
        .options(header=True, escape='"', columnNameOfCorruptRecord="uneven")
        .csv(patterns)
    )
    parsed_fields = F.array(*[F.coalesce(name, F.lit("")) for name in field_names])
    fields = F.when(F.col("uneven").isNull(), parsed_fields).otherwise(
        split_fields(first_record(F.col("uneven")))
    )
    return records_df.select(
        F.col("_metadata.file_path").alias("address"), fields.alias("fields")
    )


def parse_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return ``address``, ``is_header`` and ``fields`` per record. Records may span lines and file splits.

    A task cannot know whether its split starts inside quotes, so it tracks both cases. One summary row per split
    then resolves the actual quote state and the start of any record continued from an earlier split.
    """

    def select_by_quote_state(prefix: str) -> Column:
        return F.when(F.col("inside"), F.col(f"{prefix}_from_inside")).otherwise(
            F.col(f"{prefix}_from_outside")
        )

    position = F.struct("part", "number")
    line_by_state = {
        "from_outside": F.col("line"),
        "from_inside": F.concat(F.lit('"'), "line"),
    }
    line_states_df = _propagate_quote_state(
        lines_df.withColumns(
            {name: has_unclosed_quote(line) for name, line in line_by_state.items()}
        ),
        Window.partitionBy("address", "part").orderBy("number"),
    ).withColumns(
        {
            f"begins_{name}": F.when(
                ~F.col(f"before_{name}") & _is_non_empty_line(), position
            )
            for name in line_by_state
        }
    )

    splits_df = line_states_df.groupBy("address", "part").agg(
        *[F.max_by(name, "number").alias(name) for name in line_by_state],
        *[F.max(f"begins_{name}").alias(f"begins_{name}") for name in line_by_state],
    )
    file_window = Window.partitionBy("address").orderBy("part")
    split_states_df = (
        _propagate_quote_state(splits_df, file_window)
        .withColumnRenamed("before_from_outside", "inside")
        .withColumn(
            "earlier",
            F.max(select_by_quote_state("begins")).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("address", "part", "inside", "earlier")
    )

    split_window = (
        Window.partitionBy("address", "part")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_start_columns = {
        f"previous_{name}": F.max(f"begins_{name}").over(split_window)
        for name in line_by_state
    }
    previous_start = F.coalesce(select_by_quote_state("previous"), "earlier")
    is_continuation = select_by_quote_state("before")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "number", "line")))["line"], "\n"
    )
    return (
        skew_join(
            line_states_df.withColumns(previous_start_columns),
            split_states_df,
            ["address", "part"],
            "inner",
        )
        .filter(is_continuation | _is_non_empty_line())
        .groupBy("address", F.coalesce(select_by_quote_state("begins"), previous_start))
        .agg(
            F.bool_or(previous_start.isNull()).alias("is_header"),
            F.concat(record_text, F.lit("\n")).alias("record"),
        )
        .select(
            "address",
            "is_header",
            split_fields(first_record(F.col("record"))).alias("fields"),
        )
    )


def compute_content_digests(lines_df: DataFrame) -> DataFrame:
    """Compute a 128-bit ``digest`` per ``address``, comparable across same-size files, which a scan splits identically."""
    hash_columns = ("high", "low")
    hashed_df = lines_df.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in hash_columns}
    ).drop("line")
    numbered_df = hashed_df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("address", "part").orderBy("number")),
    )
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(name, "part", "number")).alias(name)
            for name in hash_columns
        ]
    )
    return numbered_df.groupBy("address").agg(digest.alias("digest"))


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions: whether a row ends in quotes, ``from_outside`` or ``from_inside``.

    On output, those columns hold the cumulative state after each row and ``before_*`` the state before it. A row
    that ends in the same state in both cases resets the state; any other row preserves or toggles it.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_count = F.col("flips")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted_df = transitions_df.withColumn(
        "flips", F.count_if(from_outside & ~from_inside).over(running_window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside.cast("int") + toggle_count),
        ignorenulls=True,
    ).over(running_window)
    initial_states = {"from_outside": False, "from_inside": True}
    states = {
        name: (F.coalesce(last_reset, F.lit(int(initial))) + toggle_count) % 2 == 1
        for name, initial in initial_states.items()
    }
    previous_states = {
        f"before_{name}": F.lag(name, 1, initial).over(window)
        for name, initial in initial_states.items()
    }
    return counted_df.withColumns(states).withColumns(previous_states)
