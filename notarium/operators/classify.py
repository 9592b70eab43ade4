"""Layout-rule classification from word positions, trained on catalog labels (Spark MLlib).

Each document becomes one feature vector: the share of its words whose centre falls in each cell of a
coarse page grid, its word extent, word and page counts and its number of ruling segments. Features are
plain aggregations; the model is a random forest trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notarium.functions.strings import micros, strip_space

PAGE_WIDTH, PAGE_HEIGHT = 595.0, 842.0
GRID_X, GRID_Y = 8, 12


def catalog_labels(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """doc_id, label: the latest catalog value naming a known rule (ties to the first rule by name)."""
    known = rules.select(F.lower(strip_space(F.col("rule"))).alias("label")).distinct()
    return (
        catalog.select("doc_id", F.lower(strip_space(F.col("rule"))).alias("label"), "uploaded_at")
        .join(known, "label")
        .groupBy("doc_id")
        .agg(F.min_by("label", F.struct(-micros(F.col("uploaded_at")), F.col("label"))).alias("label"))
    )


def document_features(words: DataFrame, rulings: DataFrame) -> DataFrame:
    """doc_id plus one numeric column per feature."""
    distinct = words.select("doc_id", "page_no", "word_no", "x0", "y0", "x1", "y1", "text").dropDuplicates()
    cx = (F.col("x0") + F.col("x1")) / 2
    cy = (F.col("y0") + F.col("y1")) / 2
    gx = F.least(F.greatest(F.floor(cx / PAGE_WIDTH * GRID_X), F.lit(0)), F.lit(GRID_X - 1))
    gy = F.least(F.greatest(F.floor(cy / PAGE_HEIGHT * GRID_Y), F.lit(0)), F.lit(GRID_Y - 1))
    cells = [f"g{i}" for i in range(GRID_X * GRID_Y)]
    cell_counts = (
        distinct.withColumn("cell", F.concat(F.lit("g"), (gy * GRID_X + gx).cast("int").cast("string")))
        .groupBy("doc_id").pivot("cell", cells).count()
        .na.fill(0)
    )
    totals = distinct.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count_distinct("page_no").alias("n_pages"),
        F.min("x0").alias("min_x"), F.max("x1").alias("max_x"),
        F.min("y0").alias("min_y"), F.max("y1").alias("max_y"),
        F.avg(F.length("text")).alias("mean_len"),
    )
    lines = rulings.select("doc_id", "page_no", "x0", "y0", "x1", "y1").distinct().groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rulings")
    )
    joined = totals.join(cell_counts, "doc_id").join(lines, "doc_id", "left").na.fill({"n_rulings": 0})
    shares = [(F.col(c) / F.col("n_words")).alias(c) for c in cells]
    return joined.select(
        "doc_id", *shares, "n_words", "n_pages", "min_x", "max_x", "min_y", "max_y", "mean_len",
        (F.col("n_rulings") / F.col("n_pages")).alias("rulings_per_page"),
    )


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c != "doc_id"]


def held_out(doc_id, folds: int = 5):
    """True for the fifth of documents whose doc_id hash falls in fold 0."""
    return F.pmod(F.xxhash64(doc_id), F.lit(folds)) == 0


def train(labelled: DataFrame, columns: list[str], seed: int = 42) -> PipelineModel:
    """A random forest over the assembled features, predicting the label string."""
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    indexer_model = indexer.fit(labelled)
    assembler = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label_index", featuresCol="features", numTrees=40, maxDepth=8, seed=seed)
    back = IndexToString(inputCol="prediction", outputCol="predicted_rule", labels=indexer_model.labels)
    return Pipeline(stages=[indexer_model, assembler, forest, back]).fit(labelled)


def classify_documents(words: DataFrame, rulings: DataFrame, catalog: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions, held-out evaluation).

    predictions: doc_id, predicted_rule, labelled for every document with words.
    evaluation: doc_id, label, predicted_rule for the held-out labelled documents.
    """
    features = document_features(words, rulings)
    labels = catalog_labels(catalog, rules)
    docs = features.join(labels, "doc_id", "left")
    training = docs.where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    model = train(training, feature_columns(features))
    scored = model.transform(docs)
    predictions = scored.select("doc_id", "predicted_rule", F.col("label").isNotNull().alias("labelled"))
    evaluation = scored.where(F.col("label").isNotNull() & held_out(F.col("doc_id"))).select("doc_id", "label", "predicted_rule")
    return predictions, evaluation
