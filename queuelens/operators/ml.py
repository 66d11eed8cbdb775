"""Decision-tree model of the congestion level.

The training frame is the warehouse's wide frame with numeric measures; the
two text features are coded 0..k-1 in sorted order and used as ordered
numbers.  A seeded, repeatable hold-out split feeds a search over seeds and
depths; every fit and every score is a distributed Spark job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.numbers import to_double_or_zero
from queuelens.functions.rules import derive_congestion_level
from queuelens.operators.tree_growth import grow_tree

# Features are used in this order, each where the data has it: uploaded files
# may carry the office and the two durations, the warehouse does not.
TEXT_FEATURES = ["tipo_tramite", "distrito", "oficina"]
NUMERIC_FEATURES = [
    "personas_cola",
    "tiempo_espera_min",
    "ventanillas",
    "promedio_atencion",
    "personas_por_ventanilla",
    "duracion_horas",
    "tiempo_atencion_horas",
]
# Rows without these say too little about a case to count as training rows.
REQUIRED = ["tipo_tramite", "distrito"]
FEATURES = TEXT_FEATURES + NUMERIC_FEATURES
LABEL = "label"
MIN_ROWS = 5
TEST_FRACTION = 0.2

# Depths tried per seed; None means as deep as the library allows.
DEPTHS: tuple[int | None, ...] = (3, 4, 5, 6, None)
UNLIMITED_DEPTH = 30
MAX_BINS = 256
FIRST_SEED = 42
STOP_ACCURACY = 0.95
PASS_ACCURACY = 0.90
# Labelled rows that a tree is fitted on, at most (about): below the square of
# the bins, where the library looks at every row for split candidates.  The
# same rows thus give the same tree however they are spread over the cluster.
FITTING_ROWS = 60_000
# Trees sent out and scored in one scan; each may have a node for every row it was fitted on.
SCORED_TOGETHER = 10
STATUS_PASS, STATUS_IMPROVE = "CUMPLE >= 90%", "MEJORAR DATOS"


class TrainingError(RuntimeError):
    """The data cannot train a model."""


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column that the frame has."""
    present = [c for c in columns if c in df.columns]
    return df.na.drop(how="any", subset=present) if present else df


# Entity columns a crosstab can be drawn over, in order of preference.
CROSSTAB_ENTITIES = ["distrito", "oficina", "tipo_tramite"]


def crosstab_entity(df: DataFrame) -> str | None:
    """The first entity column the frame has."""
    return next((c for c in CROSSTAB_ENTITIES if c in df.columns), None)


def prepare_training(rows: DataFrame, id_col: str = "id_fact", extra: Sequence[str] = ()) -> DataFrame:
    """Training rows: measures as doubles (NULL and text that is no number as 0), text features, label and ``extra`` columns.

    Rows without a case type or district are dropped, and the job fails when
    fewer than five remain; rows that lack another text feature are dropped after that.  A missing label column is derived with the
    fixed rule; otherwise rows with a NULL label are dropped and the label
    is kept as written (case-sensitive classes).
    """
    types = dict(rows.dtypes)
    numeric = {c: to_double_or_zero(F.col(c), text=types[c] == "string") for c in NUMERIC_FEATURES if c in types}
    if not numeric and not any(c in types for c in TEXT_FEATURES):
        raise TrainingError("no known feature column in the training data")
    present = [c for c in REQUIRED if c in types]
    kept = rows.withColumns(numeric).na.drop(subset=present) if present else rows.withColumns(numeric)
    if kept.limit(MIN_ROWS).count() < MIN_ROWS:
        raise TrainingError(f"fewer than {MIN_ROWS} rows remain to train on")
    if "nivel_congestion" in kept.columns:
        labelled = kept.where(F.col("nivel_congestion").isNotNull()).withColumn(LABEL, F.col("nivel_congestion"))
    else:
        labelled = kept.withColumn(
            LABEL, derive_congestion_level(F.col("personas_cola"), F.col("tiempo_espera_min"))
        )
    features = [c for c in FEATURES if c in labelled.columns]
    return labelled.select(id_col, *features, LABEL, *extra).na.drop(subset=features)


def feature_names(prepared: DataFrame) -> list[str]:
    return [c for c in FEATURES if c in prepared.columns]


def _text_values(rows: DataFrame) -> DataFrame:
    """The distinct (column_name, value) pairs of the text features that ``rows`` has."""
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_FEATURES if c in rows.columns
    ]
    return rows.select(F.inline(F.array(*pairs))).distinct()


def label_codes(prepared: DataFrame) -> DataFrame:
    """(column_name, value, code): codes 0..k-1 in ascending code-point order.

    Works on the distinct values only, so each window partition holds one
    column's distinct values, not rows.
    """
    stacked = _text_values(prepared)
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return stacked.select("column_name", "value", code.cast("int").alias("code"))


def codes_for_new_rows(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``codes`` of a trained model, extended by the text values that only ``rows`` has.

    A tree takes the codes as ordered numbers, so a value that training never saw gets the
    number halfway between its neighbours in sorted order.
    """
    new = _text_values(rows).join(codes, ["column_name", "value"], "left_anti")
    both = codes.select("column_name", "value", F.lit(1).alias("_known")).unionByName(
        new.select("column_name", "value", F.lit(0).alias("_known"))
    )
    smaller = F.sum("_known").over(Window.partitionBy("column_name").orderBy("value"))
    code = smaller - F.when(F.col("_known") == 1, F.lit(1.0)).otherwise(F.lit(0.5))
    return both.select("column_name", "value", code.alias("code"))


def encode(prepared: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace each text feature by its code (as a double)."""
    out = prepared
    for c in TEXT_FEATURES:
        if c not in prepared.columns:
            continue
        table = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("code").cast("double").alias(f"{c}__code")
        )
        out = out.join(table, c, "left").drop(c).withColumnRenamed(f"{c}__code", c)
    return out


def classes_of(prepared: DataFrame) -> list[str]:
    """Sorted distinct labels; a small list, one entry per class."""
    return [r[0] for r in prepared.select(LABEL).distinct().orderBy(LABEL).collect()]


def with_label_index(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``label_index``: the label's position among the sorted classes."""
    lookup = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    return df.withColumn("label_index", lookup[F.col(LABEL)])


def index_to_label(index: Column, classes: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in classes]), index.cast("int") + 1)


# ---------------------------------------------------------------------------
# Split


@dataclass(frozen=True)
class SplitPlan:
    """Test-set size and per-class quotas; ``quotas`` is None when the split
    cannot be stratified."""

    class_counts: dict[str, int]
    test_size: int
    quotas: dict[str, int] | None

    @property
    def n(self) -> int:
        return sum(self.class_counts.values())


def plan_split(class_counts: dict[str, int], test_fraction: float = TEST_FRACTION) -> SplitPlan:
    """Largest-remainder quotas (ties by label), or an unstratified plan.

    The test set has ceil(test_fraction * n) rows.  Stratification needs
    every class to have two rows and both sides to hold at least one row
    per class.
    """
    n = sum(class_counts.values())
    test_size = math.ceil(test_fraction * n)
    k = len(class_counts)
    if n == 0 or min(class_counts.values()) < 2 or test_size < k or n - test_size < k:
        return SplitPlan(dict(class_counts), test_size, None)
    quotas = {c: test_size * m // n for c, m in class_counts.items()}
    short = test_size - sum(quotas.values())
    # Remainders compared exactly as fractions of n.
    by_remainder = sorted(class_counts, key=lambda c: (-((test_size * class_counts[c]) % n), c))
    for c in by_remainder[:short]:
        quotas[c] += 1
    return SplitPlan(dict(class_counts), test_size, quotas)


def class_counts(prepared: DataFrame) -> dict[str, int]:
    """Rows per label; one entry per class."""
    return {r[0]: r[1] for r in prepared.groupBy(LABEL).count().collect()}


def split_key(seed: int | Column, id_col: str = "id_fact") -> Column:
    """Hex MD5 of '<seed>:<row id>': a repeatable pseudo-random order."""
    return F.md5(F.concat(F.lit(seed).cast("string"), F.lit(":"), F.col(id_col).cast("string")))


#: For each class the last (hash key, row id) of the test side.
SplitLimits = dict[str, tuple]


def _split_group(plan: SplitPlan) -> Column:
    return F.lit("") if plan.quotas is None else F.col(LABEL)


def split_limits(prepared: DataFrame, seeds: Sequence[int], plan: SplitPlan, id_col: str = "id_fact") -> dict[int, SplitLimits]:
    """Where the test side of each class ends, for all seeds in the same two passes over the data.

    The test rows of a class are those with its smallest (hash key, id) pairs, as many as its
    quota; without quotas all rows count as one class.  The last such pair is found by counting
    keys per leading digits and ranking only the rows that share the digits where the quota
    is reached.  One row per seed and class reaches the driver.
    """
    quotas = {"": plan.test_size} if plan.quotas is None else plan.quotas
    wanted = prepared.sparkSession.createDataFrame([q for q in quotas.items() if q[1]], "_class string, _quota bigint")
    rows = prepared.select(_split_group(plan).alias("_class"), F.col(id_col).alias("_id"), F.explode(F.lit(list(seeds))).alias("_seed"))
    rows = rows.withColumn("_key", split_key(F.col("_seed"), "_id")).withColumn("_digits", F.substring("_key", 1, 4))
    running = F.sum("_n").over(Window.partitionBy("_seed", "_class").orderBy("_digits"))
    reached = (
        rows.groupBy("_seed", "_class", "_digits")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_upto", running)
        .join(wanted, "_class")
        .where((F.col("_upto") >= F.col("_quota")) & (F.col("_upto") - F.col("_n") < F.col("_quota")))
        .select("_seed", "_class", "_digits", (F.col("_quota") - F.col("_upto") + F.col("_n")).alias("_rank"))
    )
    position = F.row_number().over(Window.partitionBy("_seed", "_class").orderBy("_key", "_id"))
    last = rows.join(F.broadcast(reached), ["_seed", "_class", "_digits"]).withColumn("_position", position)
    limits: dict[int, SplitLimits] = {seed: {} for seed in seeds}
    for r in last.where("_position = _rank").collect():
        limits[r["_seed"]][r["_class"]] = r["_key"], r["_id"]
    return limits


def in_test(seed: int, limits: SplitLimits, plan: SplitPlan, id_col: str = "id_fact") -> Column:
    """Whether a row is on the test side: a comparison in each row, nothing is sorted or stored."""
    key, group, found = split_key(seed, id_col), _split_group(plan), F.lit(False)
    for name, (last_key, last_id) in limits.items():
        before = (key < last_key) | ((key == last_key) & (F.col(id_col) <= F.lit(last_id)))
        found = found | ((group == F.lit(name)) & before)
    return found


def with_test_seeds(rows: DataFrame, limits: dict[int, SplitLimits], plan: SplitPlan, id_col: str = "id_fact") -> DataFrame:
    """Add ``test_seeds``: the seeds that have a row on their test side.

    The limits join the rows as a small table, so the query is as short for fifty seeds as for one.  Written out as
    conditions, they would fill the memory of the driver, which plans and compiles the query.
    """
    groups = sorted({group for of_seed in limits.values() for group in of_seed})
    ends = [(g, [(seed, *of_seed[g]) for seed, of_seed in limits.items() if g in of_seed]) for g in groups]
    id_type = rows.schema[id_col].dataType.simpleString()
    ends = rows.sparkSession.createDataFrame(ends, f"_group string, _ends array<struct<seed:int,key:string,id:{id_type}>>")

    def reached(end: Column) -> Column:
        key = split_key(end["seed"], id_col)
        return (key < end["key"]) | ((key == end["key"]) & (F.col(id_col) <= end["id"]))

    grouped = rows.withColumn("_group", _split_group(plan)).join(F.broadcast(ends), "_group", "left")
    seeds = F.transform(F.filter("_ends", reached), lambda end: end["seed"])
    return grouped.withColumn("test_seeds", F.coalesce(seeds, F.lit([]).cast("array<int>"))).drop("_group", "_ends")


def stratified_split(
    prepared: DataFrame, seed: int, plan: SplitPlan, id_col: str = "id_fact"
) -> DataFrame:
    """Add ``is_test`` to every prepared row, as ``split_limits`` deals them."""
    limits = split_limits(prepared, [seed], plan, id_col)
    return prepared.withColumn("is_test", in_test(seed, limits[seed], plan, id_col))


def fitting_pool(encoded: DataFrame, plan: SplitPlan, id_col: str = "id_fact", max_rows: int = FITTING_ROWS) -> DataFrame:
    """Rows thinned evenly by a hash of their id, of which the training side of any split has about ``max_rows``."""
    share = min(1.0, max_rows / max(1, plan.n - plan.test_size))
    return encoded.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)


def fitting_rows(split: DataFrame, plan: SplitPlan, id_col: str = "id_fact") -> DataFrame:
    """The training side of a split, thinned to what a tree is fitted on."""
    return fitting_pool(split.where(~F.col("is_test")), plan, id_col)


# ---------------------------------------------------------------------------
# Trees


def vectorize(encoded: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector; no categorical metadata, so every feature
    is an ordered number."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(encoded)


def tree_classifier(max_depth: int | None, seed: int, max_bins: int = MAX_BINS) -> DecisionTreeClassifier:
    """A Gini tree; ``None`` depth means the deepest the library allows."""
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label_index",
        predictionCol="prediction_index",
        probabilityCol="probability",
        rawPredictionCol="raw_prediction",
        impurity="gini",
        maxDepth=UNLIMITED_DEPTH if max_depth is None else max_depth,
        maxBins=max_bins,
        seed=seed,
        # Deep trees have thousands of nodes per level; room for their split
        # statistics means fewer passes over the data per level.
        maxMemoryInMB=1024,
    )


_NODES = (
    "id int, prediction double, leftChild int, rightChild int, "
    "split struct<featureIndex:int, leftCategoriesOrThreshold:array<double>, numCategories:int>"
)


@dataclass(frozen=True)
class TreeNode:
    node_id: int
    prediction: float
    impurity: float
    samples: int
    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None


def read_nodes(spark: SparkSession, path: str) -> list[TreeNode]:
    """Nodes of a saved tree model."""
    rows = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", "impurity", "rawCount", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("f"), F.col("split.leftCategoriesOrThreshold").alias("t"),
    ).collect()
    nodes = []
    for r in rows:
        leaf = r["leftChild"] < 0
        nodes.append(
            TreeNode(
                node_id=r["id"],
                prediction=r["prediction"],
                impurity=r["impurity"],
                samples=r["rawCount"],
                feature=None if leaf else r["f"],
                threshold=None if leaf else r["t"][0],
                left=None if leaf else r["leftChild"],
                right=None if leaf else r["rightChild"],
            )
        )
    return nodes


@dataclass(frozen=True)
class CompactTree:
    """The nodes of a tree as arrays; ``left`` is -1 in a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    prediction: np.ndarray

    def predict(self, rows: np.ndarray, depths: Sequence[int | None]) -> list[np.ndarray]:
        """Predicted label indexes of the whole tree (None) or of the tree cut at each depth, given in ascending order.

        A node at the cut predicts its own majority class, exactly as a tree grown only to that
        depth would, since trees grow level by level with the same splits.
        """
        node, level, found = np.zeros(len(rows), dtype=np.int64), 0, []
        for depth in depths:
            while depth is None or level < depth:
                inner = np.flatnonzero(self.left[node] >= 0)
                if not len(inner):
                    break
                at = node[inner]
                goes_left = rows[inner, self.feature[at]] <= self.threshold[at]
                node[inner] = np.where(goes_left, self.left[at], self.right[at])
                level += 1
            found.append(self.prediction[node])
        return found


def read_trees(spark: SparkSession, paths: dict[int, str]) -> dict[int, CompactTree]:
    """Saved tree models by seed, read together.  They are as large as the rows they were fitted on at most."""
    split = F.col("split")
    threshold = F.try_element_at(split["leftCategoriesOrThreshold"], F.lit(1))
    columns = [
        "id", split["featureIndex"].alias("feature"), threshold.alias("threshold"),
        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"), "prediction",
    ]
    trees = None
    for seed, path in paths.items():
        nodes = spark.read.schema(_NODES).parquet(f"{path}/data").select(F.lit(seed).alias("seed"), *columns)
        trees = nodes if trees is None else trees.union(nodes)
    return compact_trees(trees)


def compact_trees(nodes: DataFrame) -> dict[int, CompactTree]:
    """Trees by seed from a table of their nodes, as ``grow_trees`` returns it."""
    arrays = ("feature", "threshold", "left", "right", "prediction")
    # Deep trees have tens of thousands of nodes, which take far less memory as columns than as rows.
    table, trees = nodes.select("seed", "id", *arrays).toArrow(), {}
    for seed in sorted(pc.unique(table["seed"]).to_pylist()):
        tree = table.filter(pc.equal(table["seed"], seed)).sort_by("id")
        trees[seed] = CompactTree(*(tree[c].to_numpy() for c in arrays))
    return trees


def grow_trees(pool: DataFrame, features: Sequence[str], tests: dict[int, Column], max_depth: int | None = None) -> DataFrame:
    """For each seed the nodes of a tree grown on the pool's rows outside its test side.

    One job grows all trees, one tree in a task at a time.  A tree's rows are held in memory, so ``pool`` has to be
    bounded, as ``fitting_pool`` is.  ``tree_classifier`` gives the same trees.
    """
    depth = UNLIMITED_DEPTH if max_depth is None else max_depth

    def grow(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        values = np.column_stack([rows[f"x{i}"].to_numpy() for i in range(len(features))])
        tree = grow_tree(values, rows["label_index"].to_numpy().astype(np.int64), depth, MAX_BINS)
        size = len(tree["left"])
        tree = {"seed": np.full(size, key[0].as_py()), "id": np.arange(size)} | tree
        return pa.table([pa.array(tree[f.name]).cast(f.type) for f in nodes], schema=nodes)

    nodes = pa.schema(
        [(c, pa.int32()) for c in ("seed", "id", "feature")] + [("threshold", pa.float64())]
        + [(c, pa.int32()) for c in ("left", "right")] + [("prediction", pa.float64())]
    )
    seeds = F.explode(F.array_compact(F.array(*[F.when(~test, F.lit(seed)) for seed, test in tests.items()])))
    columns = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    rows = pool.select(seeds.alias("seed"), *columns, "label_index").repartition(len(tests), "seed")
    return rows.groupBy("seed").applyInArrow(
        grow, "seed int, id int, feature int, threshold double, left int, right int, prediction double"
    )


def count_hits(
    encoded: DataFrame, features: Sequence[str], trees: dict[int, CompactTree], tests: dict[int, Column], depths: Sequence[int | None]
) -> dict[int, tuple[int, list[int]]]:
    """For each seed its number of test rows, and how many of them its tree gets right at each depth.

    All trees are scored in one scan.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {seed: np.zeros(1 + len(depths), dtype=np.int64) for seed in sent.value}
        for batch in batches:
            rows = np.column_stack([batch[f"x{i}"].to_numpy() for i in range(len(features))])
            labels = batch["label_index"].to_numpy()
            for seed, tree in sent.value.items():
                test = np.flatnonzero(batch[f"t{seed}"].to_numpy(zero_copy_only=False))
                right = [np.count_nonzero(p == labels[test]) for p in tree.predict(rows[test], depths)]
                counts[seed] += [len(test), *right]
        seeds = pa.array(list(counts), pa.int32())
        yield pa.RecordBatch.from_arrays([seeds, pa.array([c.tolist() for c in counts.values()], pa.list_(pa.int64()))], ["seed", "counts"])

    columns = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    rows = encoded.select(*columns, "label_index", *[test.alias(f"t{seed}") for seed, test in tests.items()])
    counted = rows.mapInArrow(run, "seed int, counts array<bigint>").select("seed", F.posexplode("counts"))
    found = {seed: [0] * (1 + len(depths)) for seed in trees}
    for r in counted.groupBy("seed", "pos").agg(F.sum("col").alias("n")).collect():
        found[r["seed"]][r["pos"]] = r["n"]
    sent.destroy()
    return {seed: (n[0], n[1:]) for seed, n in found.items()}


def node_depths(nodes: list[TreeNode]) -> dict[int, int]:
    by_id = {n.node_id: n for n in nodes}
    depths, stack = {}, [(min(by_id), 0)]
    while stack:
        node_id, d = stack.pop()
        depths[node_id] = d
        node = by_id[node_id]
        if node.left is not None:
            stack += [(node.left, d + 1), (node.right, d + 1)]
    return depths


def seed_count(n: int) -> int:
    """Seeds tried: between 10 and 50, twice the row count in between."""
    return min(50, max(10, 2 * n))


# ---------------------------------------------------------------------------
# Reports


def accuracy(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """rows, correct (exact, case-sensitive match) and accuracy."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == F.col(prediction)).alias("correct"),
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("rows")))


def _zero_filled(counts: DataFrame, row_col: str, col_col: str, row_values: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long-form counts over the full (row, col) grid, zeros included.

    A conditional sum per known column value (the classes), not a cross
    join; ``row_values`` adds a zero count for every row value so that each one
    appears even without rows.
    """
    zeros = row_values.select(
        F.col(row_col).cast("string").alias(row_col), F.lit(cols[0]).alias(col_col), F.lit(0).cast("bigint").alias("rows")
    )
    both = counts.select(row_col, col_col, "rows").unionByName(zeros)
    # One sum per column value, named by position: labels may differ only in
    # case, which column names cannot tell apart.
    wide = both.groupBy(row_col).agg(
        *[
            F.sum(F.when(F.col(col_col) == F.lit(c), F.col("rows")).otherwise(F.lit(0))).alias(f"_v{i}")
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(
        row_col,
        F.inline(
            F.array(*[F.struct(F.lit(c).alias(col_col), F.col(f"_v{i}").cast("bigint").alias("rows")) for i, c in enumerate(cols)])
        ),
    )


def monthly_accuracy(scored: DataFrame, date: str, prediction: str = "prediction") -> DataFrame:
    """One row per calendar month: rows, correct predictions, accuracy, and whether that is good enough."""
    right = F.count_if(F.equal_null(LABEL, prediction))
    months = scored.groupBy(F.trunc(date, "month").alias("month")).agg(F.count(F.lit(1)).alias("rows"), right.alias("correct"))
    months = months.withColumn("accuracy", F.col("correct") / F.col("rows"))
    good = F.col("accuracy") >= PASS_ACCURACY
    return months.withColumn("status", F.when(good, STATUS_PASS).otherwise(STATUS_IMPROVE))


def confusion_matrix(scored: DataFrame, classes: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """(actual, predicted, rows) over every pair of classes."""
    counts = scored.groupBy(F.col(LABEL).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    actual = scored.sparkSession.createDataFrame([(c,) for c in classes], "actual string")
    return _zero_filled(counts, "actual", "predicted", actual, classes)


def congestion_crosstab(prepared: DataFrame, classes: Sequence[str], by: str | None = None) -> DataFrame:
    """(by, label, rows) for every value of ``by`` present and every label.

    ``by`` defaults to the first entity column present (district, office,
    case type).
    """
    by = by or crosstab_entity(prepared)
    if by is None:
        raise TrainingError("no district, office or case-type column to cross with the labels")
    rows = prepared.where(F.col(by).isNotNull())
    counts = rows.groupBy(by, LABEL).agg(F.count(F.lit(1)).alias("rows"))
    return _zero_filled(counts, by, LABEL, rows.select(by).distinct(), classes)
