"""Data-quality checks on uploads and on the published warehouse.

Spark enforces no keys, so the warehouse's primary-key, unique, not-null
and foreign-key rules are checked with queries that list every violation;
empty results mean clean tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.functions.text import clean_text, normalize_name
from queuelens.sources.tables import UPLOAD_CELLS, Warehouse

# Columns that must be non-null and unique, per warehouse table.
UNIQUE_COLUMNS = [
    ("dim_tipo_tramite", "id_tipo_tramite"),
    ("dim_tipo_tramite", "tipo_tramite"),
    ("dim_tramite", "sk_tramite"),
    ("dim_tramite", "id_tramite"),
    ("dim_geografia", "id_distrito"),
    ("dim_geografia", "distrito"),
    ("dim_estado", "id_estado"),
    ("dim_estado", "estado"),
    ("dim_tiempo", "fecha"),
    ("fact_tramites", "id_fact"),
]

# (child table, foreign key, parent table, child's own key).
FOREIGN_KEYS = [
    ("dim_tramite", "id_tipo_tramite", "dim_tipo_tramite", "sk_tramite"),
    ("fact_tramites", "sk_tramite", "dim_tramite", "id_fact"),
    ("fact_tramites", "id_distrito", "dim_geografia", "id_fact"),
    ("fact_tramites", "fecha", "dim_tiempo", "id_fact"),
    ("fact_tramites", "id_estado", "dim_estado", "id_fact"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_keys(warehouse: Warehouse) -> DataFrame:
    """Duplicate and NULL values of every key and unique column."""
    tables = warehouse.tables()
    checks = []
    for table, column in UNIQUE_COLUMNS:
        value = F.col(column).cast("string")
        counted = tables[table].groupBy(value.alias("value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        bad = counted.where(F.col("value").isNull() | (F.col("occurrences") > 1))
        checks.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
                "occurrences",
            )
        )
    return _union_all(checks)


def check_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row."""
    tables = warehouse.tables()
    orphans = []
    for child, fk, parent, row_key in FOREIGN_KEYS:
        parent_keys = tables[parent].select(fk)
        missing = tables[child].where(F.col(fk).isNotNull()).join(parent_keys, fk, "left_anti")
        orphans.append(
            missing.select(
                F.lit(child).alias("child_table"),
                F.lit(fk).alias("fk_column"),
                F.col(fk).cast("string").alias("key_value"),
                F.col(row_key).cast("bigint").alias("row_key"),
            )
        )
    return _union_all(orphans)


def check_additions(new: dict[str, DataFrame], old: Warehouse) -> DataFrame:
    """Broken keys among rows about to be added: ``table_name, column_name, value, problem``.

    Only the new rows are grouped and looked up.  Of the old tables the key columns are read, to find
    a new key that is taken already (``duplicate``) or points nowhere (``orphan``).
    """
    tables = old.tables()
    checks = []

    def found(rows: DataFrame, table: str, column: str, problem: Column | str) -> None:
        problem = F.lit(problem) if isinstance(problem, str) else problem
        value = F.col(column).cast("string").alias("value")
        checks.append(rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), value, problem.alias("problem")))

    for table, column in UNIQUE_COLUMNS:
        counted = new[table].groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        problem = F.when(F.col(column).isNull(), "null").otherwise("duplicate")
        found(counted.where(F.col(column).isNull() | (F.col("_n") > 1)), table, column, problem)
        found(tables[table].select(column).join(counted, column, "left_semi"), table, column, "duplicate")
    for child, fk, parent, _ in FOREIGN_KEYS:
        keys = new[child].select(fk).where(F.col(fk).isNotNull()).distinct()
        missing = keys.join(new[parent].select(fk), fk, "left_anti")
        found(missing.join(tables[parent].select(fk).join(missing, fk, "left_semi"), fk, "left_anti"), child, fk, "orphan")
    return _union_all(checks)


def _is_key(name: str) -> bool:
    return name.startswith(("id_", "sk_")) or name == "fecha"


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Data dictionary: table, ordinal, column, key flag, rows, non-NULLs.

    One aggregate pass per table counts every column's non-NULL values.
    """
    parts = []
    for table, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
        )
        entries = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(c).alias("column_name"),
                    F.lit(_is_key(c)).alias("is_key"),
                    F.col(f"_nn{i}").alias("non_null"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.inline(entries)).select(
                "table_name", "ordinal", "column_name", "is_key", "rows", "non_null"
            )
        )
    return _union_all(parts)


def profile_columns(uploads: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per raw cell column: rows, NULLs, blanks and exact distinct non-blank values.

    The cells are stacked into (column, value) pairs and the distinct count
    is a group-by over them, reduced map-side, so no single task holds a
    whole column.  A table without rows gives a row of zeros per column.
    """
    columns = columns or UPLOAD_CELLS
    stacked = uploads.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns]))
    )
    cleaned = stacked.select("column_name", "cell", clean_text(F.col("cell")).alias("value"))
    per_value = cleaned.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cell").isNull()).alias("nulls"),
        F.count_if(F.col("cell").isNotNull() & F.col("value").isNull()).alias("blanks"),
    )
    none = uploads.sparkSession.createDataFrame([(c, None, 0, 0, 0) for c in columns], per_value.schema)
    return per_value.unionByName(none).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.sum("blanks").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def quality_score(validated: DataFrame) -> DataFrame:
    """total, valid, errors and the whole-percent score (half up; 0 if empty)."""
    agg = validated.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("accepted")).alias("valid")
    )
    score = F.when(
        F.col("total") == 0, F.lit(0)
    ).otherwise(F.round(F.lit(100).cast("decimal(20,0)") * F.col("valid") / F.col("total"), 0).cast("int"))
    return agg.select("total", "valid", (F.col("total") - F.col("valid")).alias("errors"), score.alias("score"))


def rejection_summary(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected rows per (file, reason), with the file's name and uploader.

    The per-file counts are tiny, so they are joined to the file list after
    aggregating.
    """
    # Accepted rows have no reasons, so the explode alone keeps rejected ones.
    per_reason = (
        validated.select("upload_id", F.explode("reasons").alias("reason"))
        .groupBy("upload_id", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    return per_reason.join(files.select("upload_id", "file_name", "uploaded_by"), "upload_id", "left").select(
        "upload_id", "file_name", "uploaded_by", "reason", "rejected_rows"
    )


def uploader_quality(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Per uploader: files, upload rows, rejected rows, rejected share and the
    most frequent rejection reason (ties by reason; NULL when none).

    Rows are reduced per file first, so the join to the file list and the
    per-uploader totals work on one row per file.
    """
    per_file = validated.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    reasons = (
        validated.select("upload_id", F.explode("reasons").alias("reason"))
        .groupBy("upload_id", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    owners = files.select("upload_id", "uploaded_by")
    per_reason = reasons.join(owners, "upload_id").groupBy("uploaded_by", "reason").agg(F.sum("n").alias("n"))
    top = per_reason.groupBy("uploaded_by").agg(
        F.min_by("reason", F.struct(-F.col("n"), F.col("reason"))).alias("top_reason")
    )
    totals = owners.join(per_file, "upload_id", "left").groupBy("uploaded_by").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected_rows"),
    )
    return totals.join(top, "uploaded_by", "left").select(
        "uploaded_by",
        "files",
        "rows",
        "rejected_rows",
        F.when(F.col("rows") > 0, F.lit(100.0) * F.col("rejected_rows") / F.col("rows")).alias("rejected_pct"),
        "top_reason",
    )


def duplicate_rows(uploads: DataFrame, cells: list[str] | None = None) -> DataFrame:
    """Groups of rows whose cells repeat exactly (NULL equals NULL).

    One row per group with more than one row: the smallest (upload_id,
    line_no), the number of copies and of distinct lines.  Rows are first
    reduced per (cells, line) map-side, so a heavily repeated row does not
    pile up in one task.
    """
    cells = cells or UPLOAD_CELLS
    per_line = uploads.groupBy(*cells, "upload_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    groups = per_line.groupBy(*cells).agg(
        F.min(F.struct("upload_id", "line_no")).alias("_first"),
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("lines"),
    )
    return groups.where(F.col("copies") > 1).select(
        F.col("_first.upload_id").alias("upload_id"),
        F.col("_first.line_no").alias("line_no"),
        "copies",
        "lines",
    )


def upload_manifest(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: rows read, header columns and bytes, plus a TOTAL row."""
    lines = uploads.groupBy("upload_id").agg(F.count_distinct("line_no").alias("rows"))
    per_file = files.join(lines, "upload_id", "left").select(
        "upload_id",
        "file_name",
        "file_format",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.size(F.col("header_names")), F.lit(-1)).alias("_size"),
        "size_bytes",
    )
    per_file = per_file.withColumn(
        "columns", F.when(F.col("_size") < 0, F.lit(0)).otherwise(F.col("_size")).cast("int")
    ).drop("_size")
    total = per_file.agg(
        F.lit(None).cast("bigint").alias("upload_id"),
        F.lit("TOTAL").alias("file_name"),
        F.lit(None).cast("string").alias("file_format"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(None).cast("int").alias("columns"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("size_bytes"),
    )
    cols = ["upload_id", "file_name", "file_format", "rows", "columns", "size_bytes"]
    return per_file.select(*cols).unionByName(total.select(*cols))


def upload_preview(uploads: DataFrame, n: int = 10, missing: str = "-") -> DataFrame:
    """First n distinct lines of each file, NULL cells shown as '-'.

    Only line numbers are ranked, not whole rows, to find the last line to show of each file.  The rank
    filter is applied per map partition before the shuffle (a window group limit), so even a file with a
    huge share of the rows sends at most n lines per partition.  Re-sent copies of a line share a rank and
    are dropped afterwards.
    """
    rank = F.dense_rank().over(Window.partitionBy("upload_id").orderBy("line_no"))
    first = uploads.select("upload_id", "line_no").withColumn("_i", rank).where(F.col("_i") <= n)
    last = first.groupBy(F.col("upload_id").alias("_file")).agg(F.max("line_no").alias("_last"))
    shown = F.col("line_no").isNull() | (F.col("line_no") <= F.col("_last"))
    top = uploads.join(F.broadcast(last), F.equal_null("upload_id", "_file") & shown).dropDuplicates(["upload_id", "line_no"])
    return top.select(
        "upload_id", "line_no", *[F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in UPLOAD_CELLS]
    )


def normalize_headers(files: DataFrame) -> DataFrame:
    """Normalized header names per file; ``kept`` is false for a clashing
    name that a later column of the same file overrides."""
    headers = files.select("upload_id", F.posexplode("header_names").alias("_pos", "raw_name"))
    named = headers.select(
        "upload_id",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("column_name"),
    )
    last = F.max("ordinal").over(Window.partitionBy("upload_id", "column_name"))
    return named.withColumn("kept", F.col("ordinal") == last)


def compare_tables(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Row counts and differences of two versions of the same tables, one row per table.

    Rows are compared over all columns as a multiset: NULL equals NULL, and a row held three
    times in one version and once in the other counts as two.
    """
    parts = []
    for name, table in first.items():
        sides = table.withColumns({"_first": F.lit(1), "_second": F.lit(0)}).unionByName(
            second[name].withColumns({"_first": F.lit(0), "_second": F.lit(1)})
        )
        rows = sides.groupBy(*table.columns).agg(F.sum("_first").alias("_first"), F.sum("_second").alias("_second"))
        beyond = F.col("_first") - F.col("_second")
        totals = {
            "rows_first": F.col("_first"),
            "rows_second": F.col("_second"),
            "only_in_first": F.greatest(beyond, F.lit(0)),
            "only_in_second": F.greatest(-beyond, F.lit(0)),
        }
        counted = rows.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in totals.items()])
        same = (F.col("only_in_first") == 0) & (F.col("only_in_second") == 0)
        parts.append(counted.select(F.lit(name).alias("table_name"), *totals, same.alias("identical")))
    return reduce(DataFrame.unionByName, parts)
