"""Upkeep of the published warehouse: add new uploads, withdraw wrong ones, unite spellings, compare reloads.

Each job publishes a new version at its end, so readers never see half of a change and a
stopped run leaves the old version in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators import merging, quality, spellings
from queuelens.operators.dashboard import Filters, apply_filters, panel_values
from queuelens.operators.staging import ROW_ID, STAGING_COLUMNS, read_staged, stage_rows
from queuelens.operators.summary import SUMMARY, add_up, summarize, take_back
from queuelens.operators.warehouse import denormalize
from queuelens.plans.uploads import write_staging
from queuelens.plans.warehouse import CONFLICT_REASON, LoadError, load_snowflake, new_version, publish, published_version
from queuelens.session import materialize, work_path
from queuelens.sources.tables import (
    CASE_TYPES,
    WIDE_TABLES,
    case_uploads,
    parts_of_tables,
    read_table,
    read_warehouse,
    table_parts,
    with_case_types,
    write_parts,
)

#: The ids of the uploads that a warehouse holds already.
MERGED_UPLOADS = "merged_uploads"
DAILY_SUMMARY = "daily_summary"
#: The accepted lines of merged uploads, and which of them each merged fact row was.
UPLOADED_LINES = "uploaded_lines"
FACT_LINES = "fact_lines"
#: The largest keys of the warehouse before its first merge.
KEYS_BEFORE = "keys_before_merges"


def reload_idempotence(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load all uploads twice and compare the two published versions table by table."""
    target = target or work_path(spark, "reload")
    versions = []
    for _ in range(2):
        load_snowflake(spark, case_uploads(spark, root), target)
        versions.append(f"{target}/versions/{published_version(spark, target)}")
    first, second = (read_warehouse(spark, version).tables() for version in versions)
    return quality.compare_tables(first, second)


def unify_dimension_spellings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge members that are one name in different spellings; returns every member and what it became.

    The dimensions without the merged members, and the cases and facts with the keys that
    stay, are published together as a new version under ``target``.
    """
    target = target or work_path(spark, "unified-warehouse")
    version = new_version()
    vdir = f"{target}/versions/{version}"
    tables = {name: read_table(spark, root, name) for name in WIDE_TABLES}
    spellings.merged_members(tables).write.parquet(f"{vdir}/_merged_members")
    members = spark.read.parquet(f"{vdir}/_merged_members")

    for spec in spellings.DIMENSIONS:
        gone = members.where((F.col("dimension") == spec.column) & (F.col("id") != F.col("merged_id")))
        tables[spec.table] = tables[spec.table].join(gone.select(F.col("id").alias(spec.key)), spec.key, "left_anti")
        holder = "dim_tramite" if spec.column == "tipo_tramite" else "fact_tramites"
        tables[holder] = spellings.point_to_kept(tables[holder], members, spec.column, spec.key)
    if table_parts(spark, root, "dim_tiempo"):
        tables["dim_tiempo"] = read_table(spark, root, "dim_tiempo")
    for name, table in tables.items():
        table.write.parquet(f"{vdir}/{name}.parquet")
    publish(spark, target, version)
    return members


def _parts(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The folders of all tables of a warehouse that a merge extends."""
    names = [*merging.ADDITIONS, MERGED_UPLOADS, DAILY_SUMMARY, UPLOADED_LINES, FACT_LINES, KEYS_BEFORE]
    return parts_of_tables(spark, base, names)


def merge_uploads(spark: SparkSession, uploads: DataFrame, base: str, target: str) -> DataFrame:
    """Add uploads to the warehouse in folder ``base`` and publish the result under ``target``.

    Rows and keys of the old warehouse stay as they are, but for cases without a type, which take
    the type that an upload gives them.  Rejected rows, and all rows of a case whose types
    contradict each other or the warehouse, go to the version's quarantine with reasons.  Uploads
    merged before are left out, so a rerun adds nothing.  Returns the facts, new ones marked.

    The new version stores its own rows only and lists the folders of the old ones, which must stay.
    If the old warehouse has a daily summary, the new one has it too, brought up to date.
    A merge whose new rows break a key is refused with a ``LoadError``, and the published version stays.
    """
    version = new_version()
    vdir = f"{target}/versions/{version}"
    parts = _parts(spark, base)
    ids = uploads.select("upload_id").distinct()
    if parts[MERGED_UPLOADS]:
        merged = spark.read.parquet(*parts[MERGED_UPLOADS])
        uploads, ids = (rows.join(merged, "upload_id", "left_anti") for rows in (uploads, ids))
    ids.write.parquet(f"{vdir}/{MERGED_UPLOADS}.parquet")
    parts[MERGED_UPLOADS].append(f"{vdir}/{MERGED_UPLOADS}.parquet")
    parts[UPLOADED_LINES] += [f"{vdir}/_load/batch", f"{vdir}/_load/conflicts"]

    accepted = read_staged(spark, write_staging(stage_rows(uploads), f"{vdir}/_load")).where("accepted")
    last_old = merging.last_key(read_table(spark, base, "fact_tramites"), "id_fact")
    return merging.facts_with_names(_add_lines(spark, accepted, base, parts, target, version), last_old)


def _add_lines(
    spark: SparkSession, accepted: DataFrame, base: str, parts: dict[str, list[str]], target: str, version: str
) -> dict[str, DataFrame]:
    """Add typed lines to the warehouse in folder ``base``, publish it as ``version``, and return its tables.

    ``parts`` lists the folders that the new version starts from.
    """
    vdir = f"{target}/versions/{version}"
    old = read_warehouse(spark, base)
    merging.conflicting_cases(accepted, old).write.parquet(f"{vdir}/_load/conflict_ids")
    conflicts = spark.read.parquet(f"{vdir}/_load/conflict_ids")
    quarantined = accepted.join(conflicts, "id_tramite").withColumn("reasons", F.array(F.lit(CONFLICT_REASON)))
    quarantined.select(*ROW_ID, *STAGING_COLUMNS, "reasons").write.parquet(f"{vdir}/_load/conflicts")
    accepted.join(conflicts, "id_tramite", "left_anti").select(*ROW_ID, *STAGING_COLUMNS).write.parquet(f"{vdir}/_load/batch")
    batch = spark.read.parquet(f"{vdir}/_load/batch")
    if not parts[KEYS_BEFORE]:
        last = [(merging.last_key(old.fact_tramites, "id_fact"), merging.last_key(old.dim_tramite, "sk_tramite"))]
        spark.createDataFrame(last, "id_fact bigint, sk_tramite bigint").write.parquet(f"{vdir}/{KEYS_BEFORE}.parquet")
        parts[KEYS_BEFORE].append(f"{vdir}/{KEYS_BEFORE}.parquet")

    # Later tables look up keys in the earlier ones, new rows included.
    tables, new = old.tables(), {}
    for name, additions in merging.ADDITIONS.items():
        rows = additions(old, batch, tables)
        stored = tables["dim_tramite" if name == CASE_TYPES else name]
        rows.select([F.col(c).cast(stored.schema[c].dataType) for c in stored.columns if c in rows.columns]).write.parquet(f"{vdir}/{name}.parquet")
        if name == "fact_tramites":
            rows.select("id_fact", *ROW_ID).write.parquet(f"{vdir}/{FACT_LINES}.parquet")
            parts[FACT_LINES].append(f"{vdir}/{FACT_LINES}.parquet")
        new[name] = spark.read.parquet(f"{vdir}/{name}.parquet")
        if not new[name].isEmpty():
            parts[name].append(f"{vdir}/{name}.parquet")
            tables[name] = stored.unionByName(new[name], allowMissingColumns=True) if name != CASE_TYPES else new[name]
            if name == CASE_TYPES:
                tables["dim_tramite"] = with_case_types(tables["dim_tramite"], new[name])
    if examples := quality.check_additions(new, old).limit(5).collect():
        raise LoadError(f"the new rows break keys, version {version} not published; among them {examples}")
    if parts[DAILY_SUMMARY]:
        # What the merge changes in the summary: its own rows, and old ones whose case had no type before.
        typed_late = old.fact_tramites.join(new[CASE_TYPES], "sk_tramite", "left_semi")
        changed = tables | {"fact_tramites": new["fact_tramites"].unionByName(typed_late.select(new["fact_tramites"].columns))}
        summarize(denormalize(*[changed[name] for name in WIDE_TABLES])).write.parquet(f"{vdir}/{DAILY_SUMMARY}.parquet")
        parts[DAILY_SUMMARY].append(f"{vdir}/{DAILY_SUMMARY}.parquet")
    write_parts(spark, vdir, parts)
    publish(spark, target, version)
    return read_warehouse(spark, vdir).tables()


def _place(path: str | Column) -> str | Column:
    """What follows ``/versions/`` in the path of a folder, or of the folder that a file lies in."""
    return F.regexp_extract(path, "^.*/versions/(.*)/[^/]*$", 1) if isinstance(path, Column) else path.rpartition("/versions/")[2]


def _without(spark: SparkSession, parts: list[str], gone: DataFrame, key: str, path: str) -> list[str]:
    """The folders of a table without the rows whose ``key`` is in ``gone``.

    Only the folders that hold such rows are written anew, together, to ``path``.
    """
    if not parts:
        return parts
    holders = spark.read.parquet(*parts).select(key, _place(F.col("_metadata.file_path")).alias("_place")).join(gone, key, "left_semi")
    places = {r[0] for r in holders.select("_place").distinct().collect()}
    touched = [p for p in parts if _place(p) in places]
    if not touched:
        return parts
    spark.read.parquet(*touched).join(gone, key, "left_anti").write.parquet(path)
    return [p for p in parts if p not in touched] + [path]


def withdraw_upload(spark: SparkSession, upload_id: int | None, target: str) -> DataFrame:
    """Take one merged upload out of the warehouse published under ``target``; returns the facts, merged ones marked.

    The facts of its lines go, repeats too; equal facts of other uploads stay.  A case type that only this
    upload gave is forgotten, with the merged facts that depended on it.  Lines of other uploads that its
    types kept in the quarantine are loaded.  All other rows keep their keys, and only folders
    that held rows of the upload are written again.  A corrected file can be merged under the same id.  An
    upload that isn't in the warehouse changes nothing.
    """
    base = f"{target}/versions/{published_version(spark, target)}"
    parts = _parts(spark, base)
    wh = read_warehouse(spark, base)
    before = read_table(spark, base, KEYS_BEFORE).first()
    if spark.read.parquet(*parts[MERGED_UPLOADS]).where(F.col("upload_id") == upload_id).isEmpty():
        return merging.facts_with_names(wh.tables(), before["id_fact"])

    vdir = f"{target}/versions/{new_version()}"
    upload = spark.createDataFrame([(upload_id,)], "upload_id bigint")
    fact_lines = spark.read.parquet(*parts[FACT_LINES])
    lines = spark.read.schema(spark.read.parquet(parts[UPLOADED_LINES][0]).schema).parquet(*parts[UPLOADED_LINES])
    own = F.col("upload_id") == upload_id
    rest = materialize(lines.where(~own).join(lines.where(own).select("id_tramite"), "id_tramite", "left_semi"), "other-lines")

    typed = wh.dim_tramite.where(F.col("sk_tramite") > before["sk_tramite"]).select("sk_tramite")
    if parts[CASE_TYPES]:
        typed = typed.union(spark.read.parquet(*parts[CASE_TYPES]).select("sk_tramite"))
    typed = wh.dim_tramite.join(typed, "sk_tramite", "left_semi").join(lines.where(own), "id_tramite", "left_semi").select("sk_tramite")
    forgotten = materialize(merging.cases_to_forget(wh, typed, rest), "forgotten-cases")
    untyped_facts = wh.fact_tramites.join(forgotten, "sk_tramite", "left_semi").select("id_fact")
    gone = fact_lines.where(own).select("id_fact").union(untyped_facts.where(F.col("id_fact") > before["id_fact"])).distinct()
    gone = materialize(gone, "withdrawn-facts")
    if parts[DAILY_SUMMARY]:
        lost = wh.fact_tramites.join(gone.union(untyped_facts), "id_fact", "left_semi")
        changed = wh.tables() | {"fact_tramites": lost}
        take_back(summarize(denormalize(*[changed[name] for name in WIDE_TABLES]))).write.parquet(f"{vdir}/{DAILY_SUMMARY}.parquet")
        parts[DAILY_SUMMARY].append(f"{vdir}/{DAILY_SUMMARY}.parquet")
    new_cases = forgotten.where(F.col("sk_tramite") > before["sk_tramite"])
    for name, rows, key in (
        ("fact_tramites", gone, "id_fact"),
        (FACT_LINES, gone, "id_fact"),
        ("dim_tramite", new_cases, "sk_tramite"),
        (CASE_TYPES, forgotten, "sk_tramite"),
        (UPLOADED_LINES, upload, "upload_id"),
        (MERGED_UPLOADS, upload, "upload_id"),
    ):
        parts[name] = _without(spark, parts[name], rows, key, f"{vdir}/{name}.parquet")
    write_parts(spark, vdir, parts)

    # Of the cases that the upload had lines of, what isn't loaded is tried again.
    loaded = fact_lines.join(gone, "id_fact", "left_anti")
    tables = _add_lines(spark, rest.join(loaded, ROW_ID, "left_anti"), vdir, parts, target, new_version())
    return merging.facts_with_names(tables, before["id_fact"])


def withdraw_newest_upload(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all uploaded cases into the warehouse, then take the upload received last out again."""
    target = target or work_path(spark, "corrected-warehouse")
    merge_uploads_into_warehouse(spark, root, target)
    newest = case_uploads(spark, root).agg(F.max(F.struct("received_at", "upload_id")).alias("newest")).select("newest.upload_id")
    return withdraw_upload(spark, newest.first()[0], target)


def merge_uploads_into_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Add all uploaded cases to the warehouse: the one published under ``target``, else the one in ``root``."""
    target = target or work_path(spark, "merged-warehouse")
    version = published_version(spark, target)
    base = f"{target}/versions/{version}" if version else root
    return merge_uploads(spark, case_uploads(spark, root), base, target)


def start_summary(spark: SparkSession, base: str, target: str) -> str:
    """Publish the warehouse in folder ``base`` with a daily summary; returns the folder of that version."""
    version = new_version()
    vdir = f"{target}/versions/{version}"
    wide = denormalize(*[read_table(spark, base, name) for name in WIDE_TABLES])
    summarize(wide).write.parquet(f"{vdir}/{DAILY_SUMMARY}.parquet")
    write_parts(spark, vdir, _parts(spark, base) | {DAILY_SUMMARY: [f"{vdir}/{DAILY_SUMMARY}.parquet"]})
    publish(spark, target, version)
    return vdir


def refresh_dashboard_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all uploaded cases into the warehouse and return its daily summary, kept up by the merge.

    The warehouse is the one published under ``target``, else the one in ``root``, which gets its summary first.
    """
    target = target or work_path(spark, "summarized-warehouse")
    version = published_version(spark, target)
    base = f"{target}/versions/{version}" if version else root
    if not table_parts(spark, base, DAILY_SUMMARY):
        base = start_summary(spark, base, target)
    merge_uploads(spark, case_uploads(spark, root), base, target)
    return add_up(read_table(spark, f"{target}/versions/{published_version(spark, target)}", DAILY_SUMMARY))


def dashboard_from_summary(spark: SparkSession, root: str, filters: Filters = Filters()) -> DataFrame:
    """The dashboard's numbers for one filter set, from the daily summary of a version folder alone."""
    return panel_values(apply_filters(add_up(read_table(spark, root, DAILY_SUMMARY)), filters), SUMMARY)
