"""Test that models beat their baselines on held-out data and do not leak data from after the cutoff."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from playmart.definitions import expand_sql_references
from playmart.functions.epoch import DAY_MS, HOUR_MS, midnight_ms
from playmart.models import (
    embeddings,
    forecast,
    queries,
    recommendations,
    release_year,
    segments,
    skips,
    subscribers,
)
from playmart.models.evaluation import roc_metrics
from playmart.operators import inner_products
from playmart.operators.frames import literal_rows
from playmart.registry import QUERIES
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.sources.dataset import read_table
from tests.support import (
    assert_same_rows,
    make_table_df,
    count_rows_shuffled,
    run_sql,
    sorted_rows,
    write_tables,
)

CUTOFF_MS = midnight_ms(queries.BEHAVIOUR_CUTOFF)
FEATURE_WINDOW_FILTER = f"ts >= {CUTOFF_MS - 28 * DAY_MS} AND ts < {CUTOFF_MS}"
LABEL_WINDOW_FILTER = f"ts >= {CUTOFF_MS} AND ts < {CUTOFF_MS + 28 * DAY_MS}"

LABEL_QUERIES = {
    "churn_prediction": f"""
        SELECT user_id, NOT bool_or({LABEL_WINDOW_FILTER}) FROM staging_events WHERE user_id IS NOT NULL
        GROUP BY user_id HAVING bool_or({FEATURE_WINDOW_FILTER})
    """,
    "upgrade_propensity": f"""
        SELECT user_id, count(*) FILTER ({LABEL_WINDOW_FILTER} AND page = 'ConfirmUpgrade') > 0
        FROM staging_events WHERE user_id IS NOT NULL GROUP BY user_id
        HAVING bool_or({FEATURE_WINDOW_FILTER} AND level = 'free') AND count(*) FILTER ({FEATURE_WINDOW_FILTER} AND level = 'paid') = 0
    """,
    "skip_prediction": expand_sql_references(f"""
        SELECT user_id, session_id, ts,
            lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts) - ts < max(length) * 500 AS skipped
        FROM ${{session_events}} WHERE page = 'NextSong' GROUP BY user_id, session_id, ts
        QUALIFY ts >= {CUTOFF_MS} AND skipped IS NOT NULL AND max(length) > 0
    """),
}


def area_under_roc(probabilities, labels):
    num_positives = labels.sum()
    return (
        probabilities.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~labels).sum())


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_classifiers_score_expected_rows_with_correct_labels(spark, odd_dir, name):
    predictions = QUERIES[name](spark, odd_dir).toArrow()
    assert_same_rows(
        predictions.drop_columns("probability"), run_sql(odd_dir, LABEL_QUERIES[name])
    )
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )


@pytest.mark.parametrize(
    ("name", "model", "least_area"),
    [
        ("churn_prediction", subscribers.churn, 0.62),
        ("upgrade_propensity", subscribers.upgrade_propensity, 0.56),
        ("skip_prediction", skips.skip_prediction, 0.62),
    ],
)
def test_classifiers_meet_minimum_holdout_auc_and_report_it(
    spark, large_dir, name, model, least_area
):
    run = model(
        read_table(spark, large_dir, "staging_events"), queries.BEHAVIOUR_CUTOFF
    )
    predictions = run.predictions.toArrow()
    assert_same_rows(
        predictions.drop_columns("probability"), run_sql(large_dir, LABEL_QUERIES[name])
    )
    auc = area_under_roc(
        predictions["probability"].to_pandas(), predictions.columns[-1].to_pandas()
    )
    assert auc >= least_area
    assert run.metrics["area_under_roc"] == pytest.approx(auc, abs=1e-12)


@pytest.mark.parametrize(
    ("outcomes", "area"),
    [([False, False, False, True], 1), ([False, True, False, True], 7 / 8)],
)
def test_auc_is_exact_for_tiny_probabilities(spark, outcomes, area):
    rows = zip([1e-9, 2e-9, 2e-9, 3e-9], outcomes, strict=True)
    assert (
        roc_metrics(
            literal_rows(spark, rows, "probability double, won boolean"), "won"
        )["area_under_roc"]
        == area
    )


@pytest.mark.parametrize(
    "model",
    [subscribers.churn, subscribers.upgrade_propensity, forecast.forecast_hourly_plays],
)
def test_events_twenty_weeks_before_cutoff_affect_predictions(spark, tiny_dir, model):
    events_df = read_table(spark, tiny_dir, "staging_events")
    # Synthetic users who are active for three weeks and then churn.
    old_events = [
        {"user_id": -hour % 9, "ts": CUTOFF_MS - 140 * DAY_MS - hour * HOUR_MS}
        for hour in range(1, 505)
    ]
    old_events_df = make_table_df(
        spark,
        STAGING_EVENTS,
        [{**event, "page": "NextSong", "level": "free"} for event in old_events],
    )
    runs = (
        model(input_df, queries.BEHAVIOUR_CUTOFF)
        for input_df in (events_df, events_df.union(old_events_df))
    )
    without_old_events, with_old_events = (
        [row[1] for row in sorted_rows(run.predictions)] for run in runs
    )
    assert with_old_events != pytest.approx(without_old_events, rel=1e-3)


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (subscribers.churn, ("user_id", "probability")),
        (subscribers.upgrade_propensity, ("user_id", "probability")),
        (forecast.forecast_hourly_plays, ("hour_start", "forecast")),
    ],
)
def test_events_after_cutoff_do_not_leak_into_predictions(
    spark, data_dir, model, columns
):
    events_df = read_table(spark, data_dir, "staging_events")
    runs = (
        model(input_df, queries.BEHAVIOUR_CUTOFF)
        for input_df in (events_df, events_df.where(col("ts") < CUTOFF_MS))
    )
    assert_same_rows(*(run.predictions.select(*columns) for run in runs))


def test_future_events_do_not_leak_into_skip_probabilities(spark, data_dir):
    events_df = read_table(spark, data_dir, "staging_events")
    truncated_df = events_df.where(col("ts") < CUTOFF_MS + 7 * DAY_MS)
    early_predictions_df, all_predictions_df = (
        skips.skip_prediction(input_df, queries.BEHAVIOUR_CUTOFF).predictions
        for input_df in (truncated_df, events_df)
    )
    assert (
        set()
        < set(sorted_rows(early_predictions_df))
        < set(sorted_rows(all_predictions_df))
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    start_ms = midnight_ms(queries.FORECAST_CUTOFF)
    sql = f"SELECT floor((ts - {start_ms}) / {HOUR_MS})::BIGINT, count(*) FROM ${{plays}} GROUP BY 1"
    plays_by_hour = dict(sorted_rows(run_sql(large_dir, expand_sql_references(sql))))
    actual = np.array([plays_by_hour.get(hour, 0) for hour in range(336)])
    baseline = np.array([plays_by_hour.get(hour % 168 - 168, 0) for hour in range(336)])
    result = (
        queries.hourly_plays_forecast(spark, large_dir).toArrow().sort_by("hour_start")
    )
    assert result["actual_plays"].to_pylist() == actual.tolist()
    assert (
        np.abs(result["forecast"].to_numpy() - actual).mean()
        <= 0.95 * np.abs(baseline - actual).mean()
    )


def test_forecast_captures_trend_and_weekly_seasonality_on_noiseless_data(spark):
    hour = col("id")
    play_count = (100 + hour / 168 * 3) * when(pmod(hour, lit(168)) == 20, 5).otherwise(
        1
    )
    events_df = spark.range(-10 * 168, 336).select(
        (hour * HOUR_MS + CUTOFF_MS).alias("ts"),
        lit("NextSong").alias("page"),
        explode(sequence(lit(1), play_count.cast("int"))).alias("user_id"),
    )
    metrics = forecast.forecast_hourly_plays(
        events_df, queries.BEHAVIOUR_CUTOFF
    ).metrics
    assert metrics["mean_absolute_error"] < metrics["baseline_error"] / 2


def test_recommendations_are_unheard_diverse_and_no_worse_than_popularity_baseline(
    spark, large_dir
):
    plays = run_sql(
        large_dir, "SELECT *, start_time < '2024-10-01' AS known FROM past_songplays"
    ).to_pandas()
    plays = plays.dropna(subset="song_id")
    heard_by_user = plays[plays.known].groupby("user_id").song_id.agg(set).to_dict()
    holdout_by_user = plays[~plays.known].groupby("user_id").song_id.agg(set).to_dict()
    listener_counts = plays[plays.known].groupby("song_id").user_id.nunique().to_dict()
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: [song for song in popular_songs[: len(heard) + 10] if song not in heard][
            :10
        ]
        for user, heard in heard_by_user.items()
    }

    run = recommendations.recommend(
        read_table(spark, large_dir, "past_songplays"), queries.RECOMMENDATION_CUTOFF
    )
    predictions_by_user = (
        run.predictions.toArrow().to_pandas().sort_values("rank").groupby("user_id")
    )
    recommended = predictions_by_user.song_id.agg(set).to_dict()

    def count_hits(songs_by_user):
        return sum(
            len(set(songs) & holdout_by_user.get(user, set()))
            for user, songs in songs_by_user.items()
        )

    assert recommended.keys() == heard_by_user.keys() and all(
        len(recommended[user] - heard) == 10 for user, heard in heard_by_user.items()
    )
    assert predictions_by_user.score.is_monotonic_decreasing.all()
    assert (
        run.metrics["hits"]
        == count_hits(recommended)
        >= count_hits(baseline)
        == run.metrics["baseline_hits"]
    )
    assert len(set().union(*recommended.values())) >= 2 * len(
        set().union(*baseline.values())
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    rng = np.random.default_rng(3)
    num_factors = recommendations.ALS_RANK
    item_factors = (rng.random((1_500, num_factors)) ** 40).astype(np.float32)
    item_factors[-1] = 0.25
    user_factors = (
        rng.random((12, num_factors))
        * (np.arange(num_factors) < np.arange(12)[:, None] ** 2 / 3)
    ).astype(np.float32)
    song_ids = [f"{song:04d}" for song in range(len(item_factors))]
    user_rows = [
        (user, len(song_ids[user::12]), vector)
        for user, vector in enumerate(user_factors.tolist())
    ]
    factor_dfs = (
        literal_rows(
            spark, user_rows, "user_id bigint, songs bigint, mix array<float>"
        ),
        literal_rows(
            spark,
            zip(song_ids, item_factors.tolist(), strict=True),
            "song_id string, appeal array<float>",
        ),
    )
    monkeypatch.setattr(recommendations, "_factorize", lambda *args: factor_dfs)

    expected = []
    for user, scores in enumerate(
        user_factors.astype(float) @ item_factors.astype(float).T
    ):
        top_songs = [
            song for song in np.argsort(-scores, kind="stable") if song % 12 != user
        ][:10]
        expected += [
            (user, rank, song_ids[song], scores[song])
            for rank, song in enumerate(top_songs, start=1)
        ]
    plays = [
        {"user_id": index % 12, "song_id": song_id, "start_time": datetime(2024, 1, 1)}
        for index, song_id in enumerate(song_ids)
    ]
    assert_same_rows(
        recommendations.recommend(
            make_table_df(spark, SONGPLAYS, plays), date(2024, 2, 1)
        ).predictions,
        expected,
    )


def measure_exact_recommendation_shuffle(
    spark, user_factors, item_factors, heard_by_user
):
    user_factors, item_factors = (
        factors.astype(np.float32).astype(float)
        for factors in (user_factors, item_factors)
    )
    user_rows = [
        (user, len(heard_by_user[user]), vector)
        for user, vector in enumerate(user_factors.tolist())
    ]
    interactions = [
        (user, song) for user, songs in enumerate(heard_by_user) for song in songs
    ]
    input_dfs = (
        literal_rows(
            spark, user_rows, "user_id bigint, songs bigint, mix array<float>"
        ),
        literal_rows(
            spark, enumerate(item_factors.tolist()), "song_id int, appeal array<float>"
        ),
        literal_rows(spark, interactions, "user_id bigint, song_id int"),
    )
    actual, expected = [], []
    shuffled_row_count = count_rows_shuffled(
        spark,
        lambda: actual.extend(
            recommendations._top_unheard_songs(*input_dfs, 10).collect()
        ),
    )
    for user, vector in enumerate(user_factors):
        scores = (item_factors * vector).sum(axis=1)
        top_songs = [
            song
            for song in np.argsort(-scores, kind="stable").tolist()
            if song not in heard_by_user[user]
        ][:10]
        expected += [
            (user, rank, song, scores[song])
            for rank, song in enumerate(top_songs, start=1)
        ]
    assert_same_rows(
        [(row.user_id, row.rank, row.song_id, row.score) for row in actual], expected
    )
    return shuffled_row_count


@pytest.mark.usefixtures("as_on_a_cluster")
def test_user_song_pairs_are_not_shuffled_even_when_no_song_can_be_pruned(spark):
    user_factors, item_factors = np.split(
        np.random.default_rng(4).random((2_300, recommendations.ALS_RANK)), [300]
    )
    heard_by_user = [{user} for user in range(len(user_factors))]
    assert (
        measure_exact_recommendation_shuffle(
            spark, user_factors, item_factors, heard_by_user
        )
        < len(user_factors) * len(item_factors) / 10
    )


def test_recommendations_are_exact_across_item_blocks_with_ties_and_few_unheard_songs(
    spark, monkeypatch
):
    for name, size in {"FIRST_SHELF_ITEMS": 24, "SHELF_ITEMS": 40, "STEP": 16}.items():
        monkeypatch.setattr(inner_products, name, size)
    rng = np.random.default_rng(5)
    user_factors, item_factors = np.split(
        rng.random((400, recommendations.ALS_RANK)) ** 9 * rng.random((400, 1)), [100]
    )
    user_factors[:3], item_factors[::7], item_factors[200:] = 0, 0, item_factors[:100]
    heard_by_user = [
        set(rng.permutation(300)[: [1, 30, 295, 300][user % 4]].tolist())
        for user in range(len(user_factors))
    ]
    measure_exact_recommendation_shuffle(
        spark, user_factors, item_factors, heard_by_user
    )


def test_song_with_many_equally_weak_neighbours_affects_recommendations(spark):
    interactions = [
        (user, song) for user in range(200) for song in ("hub", f"neighbour {user}")
    ]
    interactions += [
        (user, f"hit {index}") for user in range(200, 230) for index in range(12)
    ] + [(999, "hub")]
    plays = [
        {"user_id": user, "song_id": song, "start_time": datetime(2024, 1, 1)}
        for user, song in interactions
    ]
    predictions_df = recommendations.recommend(
        make_table_df(spark, SONGPLAYS, plays), date(2024, 2, 1)
    ).predictions
    assert {
        row.song_id.split()[0]
        for row in predictions_df.where("user_id = 999").collect()
    } == {"neighbour"}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommends_all_unheard_songs_when_fewer_than_requested(spark, odd_dir):
    unheard_sql = """
        WITH heard AS (
            SELECT user_id, song_id FROM past_songplays WHERE song_id IS NOT NULL AND start_time < '2024-08-20'
        ),
        offers AS (SELECT DISTINCT user_id, unnest(list(song_id) OVER ()) FROM heard)
        FROM offers EXCEPT FROM heard
    """
    run = recommendations.recommend(
        read_table(spark, odd_dir, "past_songplays"), date(2024, 8, 20), count=20
    )
    assert_same_rows(
        run.predictions.select("user_id", "song_id"), run_sql(odd_dir, unheard_sql)
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, data_dir):
    run = segments.listener_segments(read_table(spark, data_dir, "past_songplays"))
    features_sql = """
        SELECT user_id, avg((level = 'paid' IS TRUE)::INT), avg((user_agent ILIKE '%mobile%' IS TRUE)::INT),
            avg((isodow(start_time) > 5)::INT), avg((hour(start_time) >= 18)::INT)
        FROM past_songplays GROUP BY user_id
    """
    assert_same_rows(run.predictions.drop("segment"), run_sql(data_dir, features_sql))
    users = run.predictions.toArrow().to_pandas()
    features = users[list(segments.HABIT_FEATURES)]
    squared_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(users.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert [
        run.metrics[f"segment_{segment_id}.size"] for segment_id in range(6)
    ] == users.groupby("segment").size().tolist()
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        squared_distances[users.index, users.segment].sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )


def test_release_year_estimates_beat_median_baseline(spark, large_dir):
    songs = queries.release_year_estimate(spark, large_dir).toArrow().to_pandas()
    known_years = songs.known_year
    assert songs.estimated_year.between(known_years.min(), known_years.max()).all()
    assert (songs.estimated_year - known_years).abs().mean() <= 0.7 * (
        known_years - known_years.median()
    ).abs().mean()


def test_release_year_does_not_leak_into_its_own_estimate(spark):
    def estimate_years(*years):
        rows = [
            {"song_id": song, "artist_id": "A", "year": year}
            for song, year in zip("aabc", years, strict=True)
        ]
        run = release_year.estimate_release_years(
            make_table_df(spark, STAGING_SONGS, rows)
        )
        return [row[2] for row in sorted_rows(run.predictions)]

    assert estimate_years(1990, 1950, 0, None) == [None, 1990, 1990]
    assert estimate_years(1990, 1950, 2000, None) == [2000, 1990, 1995]


def test_consecutive_songs_in_holdout_have_similar_embeddings(spark, data_dir):
    train_df = read_table(spark, data_dir, "past_songplays").where(
        "start_time < '2024-10-01'"
    )
    vectors = {
        row.song_id: np.array(row.vector)
        for row in embeddings.song_embeddings(train_df).collect()
    }
    assert len(vectors) == train_df.select("song_id").dropna().distinct().count()
    assert [np.linalg.norm(vector) for vector in vectors.values()] == pytest.approx(
        [1] * len(vectors), abs=1e-4
    )

    holdout_cte = "WITH past_songplays AS (FROM main.past_songplays WHERE start_time >= '2024-10-01') "
    transitions = sorted_rows(
        run_sql(
            data_dir,
            expand_sql_references(
                holdout_cte + "SELECT song_id, next_song_id FROM ${song_steps}"
            ),
        )
    )
    pairs = np.array(
        [
            (vectors[a], vectors[b])
            for a, b in transitions
            if a != b and a in vectors and b in vectors
        ]
    )
    permuted_vectors = np.random.default_rng(0).permutation(pairs[:, 1])
    assert (pairs[:, 0] * pairs[:, 1]).sum(axis=1).mean() > (
        pairs[:, 0] * permuted_vectors
    ).sum(axis=1).mean() + 0.1


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == queries.__name__],
)
def test_models_handle_empty_tables(spark, tmp_path, name):
    assert len(QUERIES[name](spark, write_tables(tmp_path)).collect()) == (
        336 if "forecast" in name else 0
    )
