"""Machine learning jobs for anomaly scoring, classification, clustering and embeddings."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    covar_pop,
    exp,
    expr,
    isnotnull,
    isnull,
    lit,
    log1p,
    pmod,
    split,
    var_pop,
    zeroifnull,
)

from eventgraph.algorithms.communities import bipartite_communities
from eventgraph.algorithms.edges import distinct_vertices
from eventgraph.algorithms.embeddings import compute_embeddings
from eventgraph.functions.times import DAY, HOUR, WEEK, day_index
from eventgraph.jobs.activity import computer_links
from eventgraph.jobs.logons import ROUTE_KEYS, flag_compromises
from eventgraph.model.security import MENTIONS, remote_logons
from eventgraph.operators.entities import extract_mentions
from eventgraph.operators.joins import lookup
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.operators.reshape import stack, union_all
from eventgraph.operators.sequences import add_lag_lead
from eventgraph.plans.projections import log_scaled_weight, build_usage_graph
from eventgraph.scratch import Stored, store, tidy
from eventgraph.session import run_concurrently
from eventgraph.sources.logs import AUTH, DNS, FLOWS, PROC, REDTEAM, read_log, read_logs

TRAINING_END = 3 * WEEK
USER_TARGET_KEYS = ("src_user", "dst_computer")

# Subsets of the route key that get novelty features, in addition to the full route.
NOVELTY_FEATURE_KEYS = {
    "user_target": USER_TARGET_KEYS,
    "user_origin": ("src_user", "src_computer"),
    "link": ("src_computer", "dst_computer"),
}
# Role clustering features per log, each mapped to the computer column it counts rows by.
ROLE_FEATURE_COLUMNS = {
    AUTH: {"auths_out": "src_computer", "auths_in": "dst_computer"},
    PROC: {"process_events": "computer"},
    FLOWS: {"flows_out": "src_computer", "flows_in": "dst_computer"},
    DNS: {"lookups_in": "resolved_computer"},
}


def compromise_classifier(
    spark: SparkSession, folder: str, training_end: int = TRAINING_END
) -> DataFrame:
    """Train on known compromises before ``training_end`` and score the later remote logons.

    Fits a logistic regression on key novelty, protocol and time-of-day features. No feature uses
    rows later than the logon. All features are binary, so the training set aggregates to one
    weighted row per feature vector and label, regardless of log size.
    """
    keys = ["event_time", *ROUTE_KEYS]
    logons = remote_logons(read_log(spark, folder, AUTH)).dropna(subset=keys)
    examples = logons.groupBy(*keys).agg(
        expr("bool_or(auth_type <=> 'NTLM') AS by_ntlm"),
        expr("bool_or(auth_type IS NULL) AS untyped"),
        expr("bool_or(logon_type <=> 'Network') AS by_network"),
    )
    labelled = store(flag_compromises(examples, read_log(spark, folder, REDTEAM))).frame
    features_df = _with_features(labelled)
    train_df = features_df.where(col("event_time") < training_end)
    train_counts = store(
        train_df.groupBy(
            "answers", col("is_compromise").cast("double").alias("label")
        ).count(),
        mixed=F.min("label") < F.max("label"),
    )
    scoring_df = features_df.where(col("event_time") >= training_end)
    if not train_counts.metrics["mixed"]:
        return scoring_df.select(*keys, "is_compromise", lit(0.5).alias("score"))
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=30, tol=1e-5
    )
    model = estimator.fit(
        train_counts.frame.withColumn("features", array_to_vector(col("answers")))
    )
    terms = [
        f"{weight:.17e}D * answers[{i}]" for i, weight in enumerate(model.coefficients)
    ]
    log_odds = expr(" + ".join(terms)) + model.intercept
    return scoring_df.select(
        *keys, "is_compromise", (1 / (1 + exp(-log_odds))).alias("score")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add each logon's binary feature array as the ``answers`` column.

    First-seen times are joined to the routes first, so that ``examples`` is joined only once.
    """
    routes = store(
        examples.groupBy(*ROUTE_KEYS).agg(F.min("event_time").alias("route"))
    ).frame

    def compute_first_seen(feature: str) -> Stored:
        return store(
            routes.groupBy(*NOVELTY_FEATURE_KEYS[feature]).agg(
                F.min("route").alias(feature)
            )
        )

    first_seen = routes
    tables = run_concurrently(
        examples.sparkSession, compute_first_seen, NOVELTY_FEATURE_KEYS
    )
    for join_keys, table in zip(NOVELTY_FEATURE_KEYS.values(), tables, strict=True):
        first_seen = lookup(first_seen, table, join_keys, key_source=routes)
    enriched = lookup(examples, store(first_seen), ROUTE_KEYS)
    event_time = col("event_time")
    history_duration = event_time - routes.agg(F.min("route")).scalar()
    features = [
        *[
            event_time - col(feature) <= age
            for feature in ("route", *NOVELTY_FEATURE_KEYS)
            for age in (0, HOUR, DAY)
        ],
        # Flag the cold-start period, when every key looks new.
        *[history_duration < age for age in (DAY, 3 * DAY, WEEK)],
        ~pmod(event_time, lit(DAY)).between(7 * HOUR, 19 * HOUR),
        col("src_user").contains("$@"),
        *map(col, ("by_ntlm", "untyped", "by_network")),
    ]
    return enriched.withColumn("answers", array(*features).cast("array<double>"))


def logon_surprise_scores(
    spark: SparkSession,
    folder: str,
    training_end: int = TRAINING_END,
    peer_weight: float = 5.0,
    site_weight: float = 50.0,
) -> DataFrame:
    """Compute anomaly scores for user-computer logon pairs from ``training_end`` onward.

    ``surprise`` is the negative log probability of the target computer given the user. The user's
    history is smoothed toward their community's, which is smoothed toward the site-wide one;
    ``peer_weight`` and ``site_weight`` are the pseudocounts of those priors. Known compromises are
    included in the output but are not used for training.
    """
    in_scoring = col("event_time") >= training_end
    logons = remote_logons(read_log(spark, folder, AUTH)).dropna(
        subset=["event_time", "src_user"]
    )
    pairs = store(logons.where(in_scoring).select(*USER_TARGET_KEYS).distinct()).frame
    history = _build_logon_history(logons.where(~in_scoring))
    redteam = read_log(spark, folder, REDTEAM).where(in_scoring)
    compromises = redteam.selectExpr(
        "user_name AS src_user", "dst_computer", "true AS attacked"
    )
    labelled = lookup(
        _with_history_counts(pairs, history),
        store(compromises.distinct()),
        USER_TARGET_KEYS,
        "left",
        pairs,
    )
    site_prob = col("of_computer") / lit(history.metrics["total"])
    peer_prob = _smoothed_probability(
        "of_peers_there", "of_peers", site_prob, site_weight
    )
    return labelled.select(
        *USER_TARGET_KEYS,
        isnotnull("own").alias("seen_before"),
        isnotnull("attacked").alias("is_compromise"),
        (-F.log(_smoothed_probability("own", "of_user", peer_prob, peer_weight))).alias(
            "surprise"
        ),
    )


@tidy
def _build_logon_history(logons: DataFrame) -> Stored:
    """Return the log-scaled logon count (``own``) and user ``community`` per user-target pair."""
    users, _ = bipartite_communities(build_usage_graph(logons))
    pair_weights = logons.groupBy(*USER_TARGET_KEYS).agg(
        log_scaled_weight(count("*")).alias("own")
    )
    communities = users.select("community", src_user="src")
    return store(
        lookup(pair_weights, communities, ["src_user"], key_source=logons),
        total=F.sum("own"),
    )


def _with_history_counts(pairs: DataFrame, history: Stored) -> DataFrame:
    """Join historical weights and marginal totals to pairs, dropping unseen users and targets."""
    marginal_keys = {
        "of_user": ["src_user", "community"],
        "of_computer": ["dst_computer"],
        "of_peers": ["community"],
        "of_peers_there": ["community", "dst_computer"],
    }

    def compute_marginal(name: str) -> Stored:
        return store(
            history.frame.groupBy(*marginal_keys[name]).agg(F.sum("own").alias(name))
        )

    user_totals, computer_totals, peer_totals, peer_target_totals = run_concurrently(
        pairs.sparkSession, compute_marginal, marginal_keys
    )
    known_user_pairs = store(lookup(pairs, user_totals, ["src_user"]))
    enriched = lookup(
        known_user_pairs.frame, peer_totals, ["community"], key_source=known_user_pairs
    )
    enriched = lookup(
        enriched,
        peer_target_totals,
        marginal_keys["of_peers_there"],
        "left",
        key_source=known_user_pairs,
    )
    enriched = lookup(enriched, computer_totals, ["dst_computer"], key_source=pairs)
    return lookup(
        enriched,
        history.select(*USER_TARGET_KEYS, "own"),
        USER_TARGET_KEYS,
        "left",
        key_source=pairs,
    )


def _smoothed_probability(
    count_col: str, total_col: str, prior: Column, prior_weight: float
) -> Column:
    return (zeroifnull(count_col) + prior * prior_weight) / (
        col(total_col) + prior_weight
    )


def computer_role_clusters(
    spark: SparkSession, folder: str, roles: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster computers into roles, such as workstations and servers, using k-means.

    The features are the ``log1p`` of each computer's six log activity counts.
    """
    feature_names = [
        name
        for feature_columns in ROLE_FEATURE_COLUMNS.values()
        for name in feature_columns
    ]
    mentions = union_all(
        stack(
            read_log(spark, folder, log),
            [
                {"computer": col(column), name: lit(1)}
                for name, column in feature_columns.items()
            ],
        )
        for log, feature_columns in ROLE_FEATURE_COLUMNS.items()
    )
    by_computer = mentions.dropna(subset="computer").groupBy("computer")
    activity = store(
        by_computer.agg(*[count(name).alias(name) for name in feature_names])
    )
    if not activity.rows:
        return activity.frame.withColumn("cluster", lit(0))
    features_df = activity.frame.withColumn(
        "features", array_to_vector(array(*map(log1p, feature_names)))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimator = KMeans(
        k=roles, seed=seed, maxIter=100, tol=1e-3, solver="row", predictionCol="cluster"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")


def flow_outlier_scores(
    spark: SparkSession, folder: str, ridge: float = 0.01
) -> DataFrame:
    """Score each flow by its squared Mahalanobis distance from the mean for its protocol.

    The features are the ``log1p`` of duration, packets and bytes. ``ridge`` is added to each
    variance. The Cholesky factor is computed once per protocol, so scoring a flow needs only
    forward substitution.
    """
    measures = {"x": "duration", "y": "packets", "z": "bytes"}
    columns = [
        "event_time",
        "src_computer",
        "dst_computer",
        "protocol",
        *measures.values(),
    ]
    features_df = (
        read_log(spark, folder, FLOWS)
        .where("protocol IS NOT NULL AND duration >= 0 AND packets >= 0 AND bytes >= 0")
        .select(*columns, *[log1p(name).alias(axis) for axis, name in measures.items()])
    )
    moments = features_df.groupBy("protocol").agg(
        *[avg(axis).alias(f"mean_{axis}") for axis in measures],
        *[(var_pop(axis) + ridge).alias(f"cov_{axis}{axis}") for axis in measures],
        *[covar_pop(a, b).alias(f"cov_{a}{b}") for a, b in ("yx", "zx", "zy")],
    )
    cholesky = moments.selectExpr(
        "protocol",
        *[f"mean_{axis}" for axis in measures],
        "sqrt(cov_xx) AS xx",
        "cov_yx / xx AS yx",
        "cov_zx / xx AS zx",
        "sqrt(cov_yy - yx * yx) AS yy",
        "(cov_zy - zx * yx) / yy AS zy",
        "sqrt(cov_zz - zx * zx - zy * zy) AS zz",
    )
    whitened = lookup(features_df, store(cholesky), ["protocol"]).selectExpr(
        *columns,
        "(x - mean_x) / xx AS u",
        "(y - mean_y - yx * u) / yy AS v",
        "(z - mean_z - zx * u - zy * v) / zz AS w",
        "u * u + v * v + w * w AS distance",
    )
    return whitened.selectExpr(*columns, "if(distance < 1e-9, 0D, distance) AS score")


def process_sequence_surprise(
    spark: SparkSession, folder: str, training_end: int = TRAINING_END
) -> DataFrame:
    """Fit a Markov model of process starts and score later activity per user, computer and day.

    The model counts transitions before ``training_end``, with add-one smoothing. Any number of
    processes can start in the same second, so starts are bucketed by row position, not by time.
    """
    partition_keys = ["user_name", "computer"]
    transition_keys = ["previous_process_name", "process_name"]
    in_training = col("event_time") < training_end
    starts = (
        read_log(spark, folder, PROC)
        .dropna()
        .where("event_type = 'Start'")
        .drop("event_type")
    )
    sort_columns = [*partition_keys, "event_time", "process_name"]
    numbered = add_dense_ids(starts.distinct(), sort_columns, name="place").frame
    vocab_size = (
        numbered.where(in_training).agg(count_distinct("process_name") + 1).scalar()
    )
    lagged = add_lag_lead(
        numbered, partition_keys, ["place"], previous=["process_name"]
    )
    transitions = store(lagged.dropna().drop("place")).frame
    counts = store(
        transitions.where(in_training)
        .groupBy(*transition_keys)
        .agg(count("*").alias("seen"))
    )
    scoring_df = transitions.where(~in_training)
    with_counts = lookup(scoring_df, counts, transition_keys, "left")
    totals = counts.summed(transition_keys[0], total=F.sum("seen"))
    probability = (zeroifnull("seen") + 1) / (zeroifnull("total") + vocab_size)
    return (
        lookup(with_counts, totals, transition_keys[:1], "left", key_source=scoring_df)
        .withColumn("surprise", -F.log(probability))
        .groupBy(*partition_keys, day_index())
        .agg(
            count("*").alias("transitions"),
            count_if(isnull("seen")).alias("unseen"),
            avg("surprise").alias("surprise"),
        )
    )


def node_embeddings(
    spark: SparkSession, folder: str, dimensions: int = 32, seed: int = 0
) -> DataFrame:
    """Compute unit-length user and computer embeddings for similarity search and model input.

    The graph links users to the computers they use, and computers to those they contact. The dot
    product of two embeddings is high when the nodes have similar neighborhoods.
    """

    def make_vertex_id(node_type: str, name_col: str) -> Column:
        return concat(lit(f"{node_type}:"), name_col)

    mentions = extract_mentions(read_logs(spark, folder), MENTIONS)
    endpoints = (
        make_vertex_id("User", "user_name").alias("src"),
        make_vertex_id("Computer", "computer").alias("dst"),
    )
    usage_edges = store(
        mentions.groupBy("user_name", "computer").count().select(*endpoints, "count")
    ).frame
    computer_edges = computer_links(spark, folder).select(
        make_vertex_id("Computer", "src_computer").alias("src"),
        make_vertex_id("Computer", "dst_computer").alias("dst"),
        expr("auths + flows + lookups AS count"),
    )
    edges = usage_edges.dropna().unionByName(computer_edges.where("count > 0"))
    weighted_edges = edges.withColumn("weight", log_scaled_weight(col("count")))
    id_parts = split("vertex", ":", 2)
    return compute_embeddings(
        distinct_vertices(usage_edges).dropna(), weighted_edges, dimensions, seed=seed
    ).select(id_parts[0].alias("node_type"), id_parts[1].alias("name"), "embedding")
