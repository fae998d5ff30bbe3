"""Cluster baskets into shopping missions and customers into segments, using MLlib k-means on sparse vectors."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    transform_values,
    unwrap_udt,
    when,
    zip_with,
)

from tillwise.functions.sets import set_size
from tillwise.functions.validity import is_valid_line
from tillwise.functions.vectors import squared_norm
from tillwise.operators.baskets import product_counts
from tillwise.operators.categories import with_category
from tillwise.operators.frames import with_row_number, top_n
from tillwise.scratch import (
    materialize_with_count,
    prepare_lookup_table,
    materialize,
    spool,
)
from tillwise.sources.tables import save_table, table_path
from tillwise.thresholds import Thresholds


@dataclass(frozen=True)
class ClusterModel:
    """A fitted k-means model and its mapping from feature ``name`` to vector index (``dimension``)."""

    dimensions: DataFrame
    centres: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ClusterModel":
        """Load the model written by ``Clustering.save``."""
        return cls(
            spark.read.parquet(table_path(folder, "dimensions")),
            PipelineModel.load(f"{folder}/model"),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to its nearest cluster. Rows must be distinct and have ``amounts``, a name-to-value map."""
        return self.centres.transform(_with_features(df, self.dimensions))


@dataclass(frozen=True)
class Clustering:
    """A fitted model, each row's cluster and squared distance to its centroid, and the cluster profiles."""

    model: ClusterModel
    assignments: DataFrame
    profiles: DataFrame

    def save(self, folder: str) -> None:
        """Save the model and cluster profiles, overwriting any existing output."""
        self.model.centres.write().overwrite().save(f"{folder}/model")
        save_table(self.model.dimensions, folder, "dimensions")
        save_table(self.profiles, folder, "profiles")


def cluster_baskets(
    baskets: DataFrame,
    num_missions: int = 20,
    min_support: float = 0.01,
    top_k: int = 10,
    seed: int = 0,
) -> Clustering:
    """Cluster baskets by the frequent products they contain. Each mission's profile lists its ``top_k`` products."""
    baskets, num_baskets = materialize_with_count(
        baskets.select("transaction_id", "items"), spool
    )
    products = product_counts(
        baskets, Thresholds(min_support).min_count(num_baskets)
    ).select("product_name")
    indicators = map_from_arrays("items", array_repeat(lit(1.0), size("items"))).alias(
        "amounts"
    )
    clustering = _fit_clusters(
        baskets.select("transaction_id", indicators),
        products,
        "mission",
        num_missions,
        iterations=10,
        seed=seed,
    )

    frequent_items = set_size(unwrap_udt("features")["indices"]).alias("frequent_items")
    shares = clustering.profiles.withColumnRenamed("name", "product_name").filter(
        col("share") > 0
    )
    return Clustering(
        clustering.model,
        clustering.assignments.select(
            "transaction_id", frequent_items, "mission", "distance"
        ),
        top_n(shares, top_k, [desc("share"), "product_name"], by=["mission"]),
    )


def segment_customers(
    lines: DataFrame, catalog: DataFrame, num_segments: int = 6, seed: int = 0
) -> Clustering:
    """Cluster customers by the share of their purchases in each category. A segment's profile is its mean shares."""
    purchases = (
        lines.filter(is_valid_line())
        .select("customer_id", "transaction_id", "product_name")
        .dropna()
        .distinct()
    )
    customers = spool(
        with_category(purchases, catalog)
        .groupBy("customer_id", "category")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("purchases"),
            F.min(struct(-col("count"), "category"))["category"].alias("top_category"),
            map_from_entries(collect_list(struct("category", "count"))).alias(
                "amounts"
            ),
        )
        .withColumn(
            "amounts",
            transform_values("amounts", lambda _, count: count / col("purchases")),
        )
    )
    categories = customers.select(explode(map_keys("amounts"))).distinct()
    clustering = _fit_clusters(
        customers, categories, "segment", num_segments, iterations=20, seed=seed
    )
    assignments = clustering.assignments.select(
        "customer_id", "purchases", "top_category", "segment", "distance"
    )
    return Clustering(
        clustering.model,
        assignments,
        clustering.profiles.withColumnRenamed("name", "category"),
    )


def _fit_clusters(
    df: DataFrame,
    feature_names: DataFrame,
    cluster_col: str,
    k: int,
    iterations: int,
    seed: int,
) -> Clustering:
    """Fit k-means on the ``amounts`` of the given features. Profiles hold each cluster's mean ``share`` per feature."""
    dimensions = with_row_number(
        materialize(feature_names.toDF("name")), ["name"], "dimension", start=0
    )
    df = _with_features(df, dimensions)
    # Deduplicate feature vectors before fitting, weighting each by its row count.
    distinct, num_distinct = materialize_with_count(
        df.groupBy("features").agg(F.count("*").alias("weight")), spool
    )
    # The default k-means|| initialization favours outliers, such as trade baskets, and wastes a cluster on each.
    estimator = KMeans(
        k=k,
        predictionCol=cluster_col,
        weightCol="weight",
        initMode="random",
        maxIter=iterations,
        seed=seed,
    )
    single_cluster = SQLTransformer(
        statement=f"SELECT *, 0 AS {cluster_col} FROM __THIS__"
    )
    fitted = estimator.fit(distinct) if num_distinct else single_cluster
    mean = vector_to_array(
        Summarizer.mean(col("features"), col("weight").cast("double"))
    )
    centroids = (
        fitted.transform(distinct)
        .groupBy(col(cluster_col).cast("long").alias(cluster_col))
        .agg(mean.alias("mean"))
    )
    centroids = prepare_lookup_table(
        centroids.withColumn("mean_norm", squared_norm("mean"))
    )

    assigned = (
        fitted.transform(df)
        .withColumn(cluster_col, col(cluster_col).cast("long"))
        .join(centroids, cluster_col)
    )
    shares = centroids.select(
        cluster_col, posexplode("mean").alias("dimension", "share")
    ).join(dimensions, "dimension")
    model = ClusterModel(dimensions, PipelineModel([fitted]))
    return Clustering(
        model,
        assigned.withColumn("distance", _squared_centroid_distance()),
        shares.select(cluster_col, "name", "share"),
    )


def _with_features(df: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Replace ``amounts`` with a sparse ``features`` vector and materialize the result. Unknown names are ignored."""
    key_cols = df.drop("amounts").columns
    entries = df.select(*key_cols, explode_outer("amounts").alias("name", "amount"))
    entries = entries.join(prepare_lookup_table(dimensions), "name", "left")
    known_entries = sort_array(
        collect_list(when(isnotnull("dimension"), struct("dimension", "amount")))
    )
    # Match MLlib's internal sparse vector schema. The size must be at least 1, even when there are no features.
    vector = struct(
        lit(0),
        lit(max(dimensions.count(), 1)),
        known_entries["dimension"],
        known_entries["amount"],
    )
    vector = vector.cast(
        "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    )
    return spool(
        entries.groupBy(*key_cols).agg(vector.alias("features")), features=VectorUDT()
    )


def _squared_centroid_distance() -> Column:
    """Compute the squared distance from a sparse vector to its centroid, iterating only over its stored entries."""
    vector = unwrap_udt("features")
    terms = zip_with(
        vector["indices"],
        vector["values"],
        lambda idx, value: value * (value - 2 * get("mean", idx)),
    )
    return greatest(
        aggregate(terms, "mean_norm", lambda acc, term: acc + term), lit(0.0)
    )
