"""Training jobs: prepare the warehouse rows, search seeds and depths for the
best decision tree, and report on the selected model.

A training run writes everything to its own folder: the prepared rows, one
tree per tried seed, the trials, the selected model, its metrics record,
confusion matrix, per-district crosstab and node table.  The report jobs
read the newest finished run for the same input files rather than training
again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.numbers import to_double_or_zero
from queuelens.functions.rules import derive_congestion_level
from queuelens.operators import ml
from queuelens.operators.staging import ROW_ID, clean_text_cells, stage_rows
from queuelens.plans.common import wide_frame
from queuelens.session import checkpoint_dir, materialize, path_exists, work_path
from queuelens.sources.tables import case_uploads

#: The monitored tree is trained on what is dated before this day.
MONITOR_FROM = dt.date(2024, 1, 1)
TRIALS_SCHEMA = "seed int, depth_order int, max_depth int, accuracy double, is_best boolean"


def prepare_training_frame(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows prepared for training, with id_fact as row identity."""
    return ml.prepare_training(wide_frame(spark, root, ("id_fact",)))


def label_encode_features(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the text features among the prepared rows."""
    return ml.label_codes(prepare_training_frame(spark, root))


def congestion_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Prepared rows by district and label, zeros included."""
    prepared = prepare_training_frame(spark, root)
    return ml.congestion_crosstab(prepared, ml.classes_of(prepared))


def model_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the fixed congestion rule as a predictor of the labels."""
    prepared = prepare_training_frame(spark, root)
    scored = prepared.withColumn(
        "prediction", derive_congestion_level(F.col("personas_cola"), F.col("tiempo_espera_min"))
    )
    return ml.accuracy(scored)


# ---------------------------------------------------------------------------
# Training input shared by the split, the fits and the reports.


@dataclass
class TrainingInput:
    encoded: DataFrame
    classes: list[str]
    features: list[str]
    plan: ml.SplitPlan
    codes: DataFrame
    id_col: str = "id_fact"


def training_input(
    spark: SparkSession, prepared: DataFrame, folder: str, id_col: str = "id_fact"
) -> TrainingInput:
    """Encode the prepared rows once and write them to ``folder``.

    Every seed reads this table, so the joins and the label index are
    computed a single time.
    """
    codes = ml.label_codes(prepared)
    codes.write.mode("overwrite").parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    counts = ml.class_counts(prepared)
    classes = sorted(counts)
    features = ml.feature_names(prepared)
    encoded = ml.with_label_index(ml.encode(prepared, codes), classes)
    encoded.write.mode("overwrite").parquet(f"{folder}/encoded")
    return TrainingInput(
        encoded=spark.read.parquet(f"{folder}/encoded"),
        classes=classes,
        features=features,
        plan=ml.plan_split(counts),
        codes=codes,
        id_col=id_col,
    )


def split_of(data: TrainingInput, seed: int) -> DataFrame:
    """Prepared rows with ``is_test`` and the feature vector for one seed."""
    return ml.vectorize(ml.stratified_split(data.encoded, seed, data.plan, data.id_col), data.features)


def fit_tree(data: TrainingInput, split: DataFrame, max_depth: int | None, seed: int) -> DecisionTreeClassificationModel:
    """Fit one tree on a bounded number of the split's training rows."""
    return ml.tree_classifier(max_depth, seed).fit(ml.fitting_rows(split, data.plan, data.id_col))


def stratified_split(spark: SparkSession, root: str, seed: int = ml.FIRST_SEED) -> DataFrame:
    """The seeded 80/20 split of the prepared rows: id_fact, label, is_test."""
    prepared = prepare_training_frame(spark, root)
    plan = ml.plan_split(ml.class_counts(prepared))
    return ml.stratified_split(prepared, seed, plan).select("id_fact", ml.LABEL, "is_test")


def _predicted_labels(scored: DataFrame, classes: list[str]) -> DataFrame:
    return scored.withColumn("prediction", ml.index_to_label(F.col("prediction_index"), classes))


def train_congestion_tree(
    spark: SparkSession, root: str, max_depth: int = 5, seed: int = ml.FIRST_SEED
) -> DataFrame:
    """Fit one tree on the training split and score the test split."""
    data = training_input(spark, prepare_training_frame(spark, root), work_path(spark, "tree"))
    split = split_of(data, seed)
    model = fit_tree(data, split, max_depth, seed)
    scored = model.transform(split.where(F.col("is_test")))
    return _predicted_labels(scored, data.classes).select("id_fact", ml.LABEL, "prediction")


def monitor_model(
    spark: SparkSession, rows: DataFrame, folder: str, trained_before: dt.date = MONITOR_FROM, max_depth: int = 5
) -> DataFrame:
    """Train one tree on the rows dated before a day and report its accuracy in each month from then on.

    ``rows`` is the wide frame with ``id_fact``; undated rows are left out.  The tree is fitted on all
    earlier rows and learns nothing from later ones: a case type or district that only those have
    is placed between its neighbours in sorted order, and a label that only those have is never predicted.
    The model is saved under ``<folder>/model``.  Without earlier rows the job fails.
    """
    dated = materialize(ml.prepare_training(rows.where(F.col("fecha").isNotNull()), extra=["fecha"]), "dated-rows")
    earlier = F.col("fecha") < F.lit(trained_before)
    past = dated.where(earlier).drop("fecha")
    if past.isEmpty():
        raise ml.TrainingError(f"no labelled rows before {trained_before} to train on")
    data = training_input(spark, past, folder)
    fitted = ml.tree_classifier(max_depth, ml.FIRST_SEED).fit(ml.vectorize(data.encoded, data.features))
    fitted.write().save(f"{folder}/model")
    model = DecisionTreeClassificationModel.load(f"{folder}/model")

    later = dated.where(~earlier)
    codes = ml.codes_for_new_rows(later, data.codes)
    scored = model.transform(ml.vectorize(ml.encode(later, codes), data.features))
    return ml.monthly_accuracy(_predicted_labels(scored, data.classes), "fecha")


def monitor_congestion_model(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """How well a tree trained on the cases before 2024 does in each later month, to see when to train anew.

    The model goes to ``target``, by default a new folder.
    """
    return monitor_model(spark, wide_frame(spark, root, ("id_fact",)), target or work_path(spark, "monitored-tree"))


# ---------------------------------------------------------------------------
# Search


@dataclass
class TrainingRun:
    folder: str
    rows: int
    classes: list[str]
    features: list[str]
    trials: list[tuple[int, int, int | None, float, bool]]
    best_seed: int
    best_depth: int | None
    best_accuracy: float

    @property
    def status(self) -> str:
        return ml.STATUS_PASS if self.best_accuracy >= ml.PASS_ACCURACY else ml.STATUS_IMPROVE


def _evaluate_seeds(
    spark: SparkSession, data: TrainingInput, pool: DataFrame, seeds: list[int], folder: str
) -> list[list[float]]:
    """Accuracy of each depth for each seed.

    However many seeds there are, all their splits are found together and all their trees grown together, from the bounded
    ``pool``.  A few trees at a time go to the machines that score them, so their nodes never fill the
    driver's memory.  The shallower trees are the deepest tree cut at their depth.
    """
    limits = ml.split_limits(data.encoded, seeds, data.plan, data.id_col)
    tests = {seed: F.array_contains("test_seeds", seed) for seed in seeds}
    path = f"{folder}/trees/first_seed={seeds[0]}"
    pool = ml.with_test_seeds(pool, limits, data.plan, data.id_col)
    ml.grow_trees(pool, data.features, tests).write.mode("overwrite").parquet(path)
    nodes, hits = spark.read.parquet(path), {}
    for some in (seeds[i : i + ml.SCORED_TOGETHER] for i in range(0, len(seeds), ml.SCORED_TOGETHER)):
        trees = ml.compact_trees(nodes.where(F.col("seed").isin(some)))
        rows = ml.with_test_seeds(data.encoded, {seed: limits[seed] for seed in some}, data.plan, data.id_col)
        hits |= ml.count_hits(rows, data.features, trees, {seed: tests[seed] for seed in some}, ml.DEPTHS)
    return [[right / max(1, hits[seed][0]) for right in hits[seed][1]] for seed in seeds]


def search_trees(
    spark: SparkSession,
    data: TrainingInput,
    folder: str,
    max_seeds: int | None = None,
    parallelism: int | None = None,
) -> TrainingRun:
    """Try seeds 42, 43, ... with depths 3, 4, 5, 6 and unlimited.

    After all depths of a seed, the search stops once the best accuracy
    reaches 95%.  The first ``parallelism`` seeds (default: the cluster's default
    parallelism) are tried together, then, if none was good enough, all others; results are
    taken in seed order, so the trials and the stopping point are the same
    as one seed at a time.
    """
    parallelism = max(1, parallelism or spark.sparkContext.defaultParallelism)
    n = data.plan.n
    count = ml.seed_count(n) if max_seeds is None else min(max_seeds, ml.seed_count(n))
    seeds = list(range(ml.FIRST_SEED, ml.FIRST_SEED + count))
    trials: list[tuple[int, int, int | None, float]] = []
    best: tuple[float, int, int | None] | None = None
    stopped = False
    ml.fitting_pool(data.encoded, data.plan, data.id_col).write.mode("overwrite").parquet(f"{folder}/fitting_pool")
    pool = spark.read.parquet(f"{folder}/fitting_pool")
    for batch in filter(None, (seeds[:parallelism], seeds[parallelism:])):
        for seed, accs in zip(batch, _evaluate_seeds(spark, data, pool, batch, folder)):
            for order, (depth, acc) in enumerate(zip(ml.DEPTHS, accs), start=1):
                trials.append((seed, order, depth, acc))
                if best is None or acc > best[0]:
                    best = (acc, seed, depth)
            if best[0] >= ml.STOP_ACCURACY:
                stopped = True
                break
        if stopped:
            break
    if best is None or best[0] == 0.0:
        raise ml.TrainingError("every tree scored zero accuracy")
    acc, seed, depth = best
    marked = [(s, o, d, a, (s, d) == (seed, depth) and a == acc) for s, o, d, a in trials]
    first = next(i for i, t in enumerate(marked) if t[4])
    marked = [(s, o, d, a, i == first) for i, (s, o, d, a, _) in enumerate(marked)]
    return TrainingRun(
        folder=folder,
        rows=n,
        classes=data.classes,
        features=data.features,
        trials=marked,
        best_seed=seed,
        best_depth=depth,
        best_accuracy=acc,
    )


def _best_model(spark: SparkSession, data: TrainingInput, run: TrainingRun) -> DecisionTreeClassificationModel:
    """The selected tree, saved under ``<folder>/best_model``.

    It is fitted at the best depth on the best seed's split, which gives the tree that the search scored.
    """
    path = f"{run.folder}/best_model"
    model = fit_tree(data, split_of(data, run.best_seed), run.best_depth, run.best_seed)
    model.write().overwrite().save(path)
    return DecisionTreeClassificationModel.load(path)


def _node_table(spark: SparkSession, run: TrainingRun) -> DataFrame:
    nodes = ml.read_nodes(spark, f"{run.folder}/best_model")
    depths = ml.node_depths(nodes)
    rows = [
        (
            n.node_id,
            depths[n.node_id],
            n.left is None,
            None if n.feature is None else run.features[n.feature],
            n.threshold,
            float(n.impurity),
            int(n.samples),
            run.classes[int(n.prediction)],
            n.left,
            n.right,
        )
        for n in nodes
    ]
    schema = (
        "node_id int, depth int, is_leaf boolean, feature string, threshold double, impurity double, "
        "samples bigint, majority_class string, left_child int, right_child int"
    )
    return spark.createDataFrame(rows, schema)


def run_training_job(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    max_seeds: int | None = None,
    parallelism: int | None = None,
    id_col: str = "id_fact",
) -> TrainingRun:
    """Prepare, search, save the best model and write every report to ``folder``."""
    prepared = ml.prepare_training(rows, id_col)
    data = training_input(spark, prepared, folder, id_col)
    run = search_trees(spark, data, folder, max_seeds, parallelism)
    spark.createDataFrame(run.trials, TRIALS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/trials")
    model = _best_model(spark, data, run)

    split = split_of(data, run.best_seed)
    test_scored = _predicted_labels(model.transform(split.where(F.col("is_test"))), data.classes)
    ml.confusion_matrix(test_scored, data.classes).write.mode("overwrite").parquet(f"{folder}/confusion_matrix")
    all_scored = _predicted_labels(model.transform(ml.vectorize(data.encoded, data.features)), data.classes)
    all_scored.select(id_col, ml.LABEL, "prediction").write.mode("overwrite").parquet(f"{folder}/predictions")
    ml.congestion_crosstab(prepared, data.classes).write.mode("overwrite").parquet(f"{folder}/crosstab")
    _node_table(spark, run).write.mode("overwrite").parquet(f"{folder}/tree_nodes")
    metrics_frame(spark, run).coalesce(1).write.mode("overwrite").json(f"{folder}/metrics")
    return run


METRICS_SCHEMA = (
    "rows bigint, features array<string>, classes array<string>, accuracy double, best_depth int, status string"
)


def metrics_frame(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """The one-row metrics record of a run."""
    accuracy = round(run.best_accuracy * 100, 1)
    record = (run.rows, run.features, run.classes, accuracy, run.best_depth, run.status)
    return spark.createDataFrame([record], METRICS_SCHEMA)


TRAINING_TABLES = ["fact_tramites", "dim_tramite", "dim_tipo_tramite", "dim_geografia", "dim_estado"]
_RUN_INDEX_SCHEMA = "folder string, trained_at timestamp"
_RUNS: dict[str, str] = {}
# To be raised with every change that alters what training returns.
ALGORITHM_VERSION = 2


def input_fingerprint(spark: SparkSession, root: str, tables: list[str] = TRAINING_TABLES) -> str:
    """A digest of the input files (path, size, modification time).

    Training is deterministic given its input, so a run can be reused for
    as long as these files are unchanged.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(conf)
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def _run_index(spark: SparkSession, key: str) -> str:
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/queuelens/training-runs/{key}"


def training_run_folder(
    spark: SparkSession, root: str, max_seeds: int | None = None, retrain: bool = False
) -> str:
    """The folder of the newest finished training run on ``root``'s tables.

    Runs are listed in an index under the shared checkpoint folder, keyed
    by a digest of the input files and of the training settings; a run is only
    listed once its metrics are written, so the report jobs (and later
    sessions) reuse it instead of training again.  ``retrain`` always
    trains a new run (in a new folder) and lists it.
    """
    settings = (ALGORITHM_VERSION, max_seeds, ml.FITTING_ROWS, ml.DEPTHS, ml.FEATURES, ml.TEST_FRACTION, ml.STOP_ACCURACY)
    key = f"{input_fingerprint(spark, root)}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:12]}"
    folder = None if retrain else _RUNS.get(key)
    if folder and path_exists(spark, f"{folder}/metrics"):
        return folder
    index = _run_index(spark, key)
    folder = None
    if path_exists(spark, index):
        folder = spark.read.schema(_RUN_INDEX_SCHEMA).json(index).agg(F.max_by("folder", "trained_at")).first()[0]
    if retrain or not folder or not path_exists(spark, f"{folder}/metrics"):
        folder = work_path(spark, "training")
        run_training_job(spark, wide_frame(spark, root, ("id_fact",)), folder, max_seeds)
        spark.createDataFrame(
            [(folder, dt.datetime.now(dt.UTC).replace(tzinfo=None))], _RUN_INDEX_SCHEMA
        ).coalesce(1).write.mode("append").json(index)
    _RUNS[key] = folder
    return folder


def run_training(spark: SparkSession, root: str) -> DataFrame:
    """Train on the warehouse in a new run folder and return the metrics record."""
    folder = training_run_folder(spark, root, retrain=True)
    return spark.read.schema(METRICS_SCHEMA).json(f"{folder}/metrics")


def upload_training_rows(uploads: DataFrame) -> DataFrame:
    """Uploaded lines as training rows: each line once, text cells cleaned, ``line_id`` as row identity."""
    lines = clean_text_cells(uploads.dropDuplicates(ROW_ID))
    columns = [*ml.FEATURES, "nivel_congestion"]
    return lines.select(F.concat_ws(":", *ROW_ID).alias("line_id"), *[c for c in columns if c in lines.columns])


def train_on_uploads(
    spark: SparkSession, root: str, target: str | None = None, max_seeds: int | None = None
) -> DataFrame:
    """Train on the uploaded lines, with all ten features, and return the metrics record.

    The model and its reports go to ``target``, by default a new run folder.
    """
    folder = target or work_path(spark, "training-uploads")
    rows = materialize(upload_training_rows(case_uploads(spark, root)), "upload-training-rows")
    run_training_job(spark, rows, folder, max_seeds, id_col="line_id")
    return spark.read.schema(METRICS_SCHEMA).json(f"{folder}/metrics")


def fill_missing_levels(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse tree's congestion level for accepted uploaded lines that came without one.

    A case type or district that the warehouse lacks is placed between its neighbours in sorted
    order, so every line gets a level.
    """
    folder = training_run_folder(spark, root)
    metrics = spark.read.schema(METRICS_SCHEMA).json(f"{folder}/metrics").first()
    staged = materialize(stage_rows(case_uploads(spark, root).dropDuplicates(ROW_ID)), "staged-lines")
    lines = staged.where(F.col("accepted") & F.col("nivel_congestion").isNull()).na.drop(subset=ml.REQUIRED)
    measures = {c: to_double_or_zero(F.col(c)) for c in metrics["features"] if c in ml.NUMERIC_FEATURES}
    rows = lines.select(*ROW_ID, *metrics["features"]).withColumns(measures)
    codes = ml.codes_for_new_rows(rows, spark.read.parquet(f"{folder}/codes"))
    model = DecisionTreeClassificationModel.load(f"{folder}/best_model")
    scored = model.transform(ml.vectorize(ml.encode(rows, codes), metrics["features"]))
    return _predicted_labels(scored, metrics["classes"]).select(*ROW_ID, "prediction")


def model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The selected tree's metrics record, from the newest run."""
    return spark.read.schema(METRICS_SCHEMA).json(f"{training_run_folder(spark, root)}/metrics")


def search_best_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every fitted (seed, depth) with its hold-out accuracy and the best one."""
    return spark.read.parquet(f"{training_run_folder(spark, root)}/trials")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual-by-predicted counts of the selected tree on its test split."""
    return spark.read.parquet(f"{training_run_folder(spark, root)}/confusion_matrix")


def predict_congestion(spark: SparkSession, root: str) -> DataFrame:
    """The selected tree's prediction for every prepared row."""
    return spark.read.parquet(f"{training_run_folder(spark, root)}/predictions")


def tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    """One row per node of the selected tree."""
    return spark.read.parquet(f"{training_run_folder(spark, root)}/tree_nodes")
