"""Test the models on held-out data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from stayweave.models import recommendations
from stayweave.models.climates import cluster_climates
from stayweave.models.forecast import forecast_check_ins
from stayweave.models.logistic import predict_out_of_fold
from stayweave.models.lost_data import score_hotels
from stayweave.models.notices import score_gaps
from stayweave.models.recommendations import recommend
from stayweave.models.stay_type import CLASSES, predict_stay_types
from stayweave.operators.bookings import classify_stays
from stayweave.operators.weather import daily_temperatures
from stayweave.plans.inputs import Inputs
from tests.comparing import assert_rows_equal

TRAINING_CUTOFF = datetime(2024, 9, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def untidy(spark, untidy_folder):
    return Inputs(spark, untidy_folder)


def is_before_cutoff():
    return F.col("booked_at") < F.lit(TRAINING_CUTOFF)


class TestStayType:

    def test_predictions_ignore_post_cutoff_check_outs_and_ids(self, untidy):
        bookings = untidy.bookings()
        masked = bookings.withColumns(
            {
                name: F.when(is_before_cutoff(), F.col(name))
                for name in ("id", "srch_co", "swap_ci_co")
            }
        )
        predicted = (
            predict_stay_types(bookings, TRAINING_CUTOFF)
            .drop("id", "stayType")
            .collect()
        )
        assert (
            len(predicted)
            == bookings.where(~is_before_cutoff() & F.isnotnull("srch_ci")).count()
        )
        for row in predicted:
            probabilities = [row[f"p_{name}"] for name in CLASSES]
            assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
        assert_rows_equal(
            predict_stay_types(masked, TRAINING_CUTOFF).drop("id", "stayType"),
            predicted,
        )


class TestForecast:

    def test_block_booking_does_not_inflate_nearby_days(self, spark):
        first_day = date(2024, 11, 1)
        days = [first_day + timedelta(days=offset) for offset in range(-30, 0)]
        rows = [(1, day, datetime.combine(day, time())) for day in days]
        rows += [(1, date(2024, 11, 3), datetime(2024, 10, 1))] * 5000
        bookings = spark.createDataFrame(
            rows, "hotel_id long, srch_ci date, booked_at timestamp"
        )
        forecast = forecast_check_ins(bookings, first_day).collect()
        assert max(row.forecast - row.on_books for row in forecast) < 50

    def test_counts_are_exact_and_forecast_ignores_post_cutoff_bookings(self, untidy):
        bookings = untidy.bookings()
        first_day = TRAINING_CUTOFF.date()
        all_rows = bookings.collect()
        train_rows = bookings.where(is_before_cutoff()).collect()
        actual = Counter((row.hotel_id, row.srch_ci) for row in all_rows)
        on_books = Counter((row.hotel_id, row.srch_ci) for row in train_rows)
        keys = [
            (hotel_id, first_day + timedelta(days=offset))
            for hotel_id in {row.hotel_id for row in train_rows} - {None}
            for offset in range(28)
        ]
        forecast = forecast_check_ins(bookings, first_day)
        assert_rows_equal(
            forecast.drop("forecast"),
            [(*key, on_books[key], actual[key]) for key in keys],
        )
        assert all(
            row.on_books <= row.forecast < math.inf for row in forecast.collect()
        )
        train_only_forecast = forecast_check_ins(
            bookings.where(is_before_cutoff()), first_day
        )
        assert_rows_equal(
            train_only_forecast.drop("actual"), forecast.drop("actual").collect()
        )


class TestRecommendations:
    @staticmethod
    def visits(bookings):
        train_visits = defaultdict(set)
        holdout_visits = defaultdict(set)
        rows = (
            bookings.select("user_id", "hotel_id", is_before_cutoff())
            .dropna()
            .collect()
        )
        for user_id, hotel_id, before_cutoff in rows:
            (train_visits if before_cutoff else holdout_visits)[user_id].add(hotel_id)
        return train_visits, holdout_visits

    def test_returns_top_k_unbooked_hotels_without_leakage(self, untidy):
        train_visits, holdout_visits = self.visits(untidy.bookings())
        all_hotels = set().union(*train_visits.values())
        rows = recommend(untidy.bookings(), TRAINING_CUTOFF).collect()
        top_k = defaultdict(list)
        for row in sorted(rows):
            top_k[row.user_id].append(row.hotel_id)
            assert row.rank == len(top_k[row.user_id])
            assert row.hit == (row.hotel_id in holdout_visits[row.user_id])
        for guest, booked in train_visits.items():
            assert set(top_k[guest]) <= all_hotels - booked
            assert (
                len(top_k[guest])
                == len(set(top_k[guest]))
                == min(5, len(all_hotels - booked))
            )
        train_only_result = recommend(
            untidy.bookings().where(is_before_cutoff()), TRAINING_CUTOFF
        )
        assert_rows_equal(train_only_result.drop("hit"), [row[:3] for row in rows])

    def test_results_are_independent_of_partitioning(
        self, spark, settings, monkeypatch
    ):
        rng = random.Random(0)
        start = datetime(2024, 1, 1)
        rows = [(0, hotel_id) for hotel_id in range(0, 600, 2)]
        rows += [
            (guest, guest + rng.randrange(9))
            for guest in range(1, 590)
            for _ in range(3)
        ]
        bookings = spark.createDataFrame(
            [
                (*row, start + timedelta(hours=rng.randrange(5000)), None)
                for row in rows
            ],
            "user_id long, hotel_id long, booked_at timestamp, srch_ci date",
        )
        expected = recommend(bookings, TRAINING_CUTOFF).collect()
        monkeypatch.setattr(recommendations, "_HOTELS_PER_LANE", 2)
        settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
        assert_rows_equal(recommend(bookings, TRAINING_CUTOFF), expected)

    def test_candidate_pruning_for_large_accounts_matches_brute_force(
        self, spark, monkeypatch
    ):
        """Cover agencies that have booked all, nearly all, or half of the hotels."""
        rng = random.Random(1)
        start = datetime(2024, 1, 1)
        sizes = [500] * 10 + [497] * 10 + [480] * 5 + [250] * 10 + [3] * 50
        rows = [
            (n, hotel)
            for n, size in enumerate(sizes)
            for hotel in rng.sample(range(500), size)
        ]
        bookings = spark.createDataFrame(
            [
                (*row, start + timedelta(hours=rng.randrange(5000)), None)
                for row in rows
            ],
            "user_id long, hotel_id long, booked_at timestamp, srch_ci date",
        )
        rank_fn = recommendations._rank
        score_fn = recommendations._by_taste
        rank_inputs = []
        link_counts = []

        def rank_spy(*args):
            rank_inputs.extend(df.toPandas() for df in args[:3])
            return rank_fn(*args)

        def score_spy(links):
            link_counts.append(links.count())
            return score_fn(links)

        monkeypatch.setattr(recommendations, "_rank", rank_spy)
        monkeypatch.setattr(recommendations, "_by_taste", score_spy)
        result = recommend(bookings, TRAINING_CUTOFF).drop("hit")

        popular, visits, related = rank_inputs
        links = visits.merge(related).assign(hotel_id=lambda df: df.related)
        links["score"] = links.affinity * links.bookings / links.all_bookings
        scores = (
            pd.concat([popular, links]).groupby(["user_id", "hotel_id"]).score.max()
        )
        unbooked = scores.drop(rows, errors="ignore").reset_index()
        ranked = unbooked.sort_values(["score", "hotel_id"], ascending=[False, True])
        ranked["rank"] = ranked.groupby("user_id").cumcount() + 1
        assert_rows_equal(
            result, ranked[ranked["rank"] <= 5][result.columns].values.tolist()
        )
        assert sum(link_counts) < 20 * len(visits) < len(links) / 10


class TestClimates:

    @pytest.mark.parametrize("kinds", [1, 3, 6])
    def test_few_distinct_profiles_get_one_cluster_each(self, spark, kinds):
        rows = [
            (f"cell {cell}", date(2024, month, 1), float(min(cell, kinds - 1)))
            for cell in range(200)
            for month in range(1, 13)
        ]
        daily = spark.createDataFrame(
            [*rows, ("one month only", date(2024, 1, 1), 9.0)],
            "geohash string, wthr_date date, avg_tmpr_c double",
        )
        result = cluster_climates(daily).select("mean_c", "cluster").distinct()
        assert_rows_equal(
            result, [(float(profile), profile) for profile in range(kinds)]
        )


def test_distinguishes_data_loss_from_low_volume_closures_and_seasonality(spark):
    rng, rows = random.Random(0), []
    scenarios = ["outage", "busy", "quiet", "weekdays only", "seasonal"] * 20
    for hotel_id, scenario in enumerate(scenarios):
        gap_start = rng.randrange(40, 150)
        gap_days = rng.randrange(3, 12)
        gap_days = {"outage": gap_days, "seasonal": gap_days * 10 + 60}.get(scenario, 0)
        for offset in range(365):
            day = date(2024, 1, 1) + timedelta(days=offset)
            in_gap = gap_start <= offset < gap_start + gap_days
            if not in_gap and not (scenario == "weekdays only" and day.weekday() >= 5):
                probability = 0.01 if scenario == "quiet" else 0.25
                rows += [(hotel_id, day)] * sum(
                    rng.random() < probability for _ in range(16)
                )
    rows += [(0, None), (None, None)]
    bookings = spark.createDataFrame(rows, "hotel_id long, srch_ci date")
    bookings = bookings.withColumn("srch_co", F.date_add("srch_ci", 2))
    scores = score_hotels(bookings).collect()

    def count_misclassified(predict):
        return sum(
            predict(row) != (scenarios[row.hotel_id] == "outage") for row in scores
        )

    assert len(scores) == len(scenarios) and all(0 <= row.score <= 1 for row in scores)
    assert count_misclassified(lambda row: row.score > 0.5) <= 3
    assert count_misclassified(lambda row: row.breaks_fixed_band) >= 40


class TestOutageScores:
    NOTICES = (
        "notice_id long, hotel_id long, kind string, first_day date, last_day date"
    )

    def test_out_of_fold_scores_match_regularized_reference_fit(self, spark):
        rng = np.random.default_rng(0)
        values = rng.normal(size=90)
        folds = np.arange(90) % 3
        labels = (values + rng.logistic(size=90) > 0).astype(int).tolist()[:60] + [
            None
        ] * 30
        df = spark.createDataFrame(
            zip(folds.tolist(), values.tolist(), labels),
            "fold int, value double, label int",
        )
        features = [F.col("value"), F.lit(7.0)]
        result = predict_out_of_fold(df, features, 3, prior_odds=F.lit(-0.5))
        design_matrix = np.stack(
            [np.ones(90), (values - values.mean()) / values.std()], axis=1
        )
        expected = []
        for fold in range(3):
            train_idx = np.flatnonzero(folds[:60] != fold)
            weights = np.zeros(2)
            for _ in range(2000):
                probabilities = 1 / (1 + np.exp(0.5 - design_matrix @ weights))
                residuals = np.array(labels[:60])[train_idx] - probabilities[train_idx]
                weights += 0.05 * (residuals @ design_matrix[train_idx] - weights)
            expected += zip(
                values[folds == fold].tolist(), probabilities[folds == fold].tolist()
            )
        assert_rows_equal(result.select("value", "score"), expected)

    def test_gap_is_labeled_only_when_overlapping_notices_agree(self, spark):
        def to_date(day):
            return day and date(2024, 1, day)

        reports = [(0, "outage", 13, 17), (1, "closure", 25, 19), (2, "outage", 1, 10)]
        reports += [
            (3, "outage", 11, 19),
            (3, "closure", 11, 11),
            (4, " Outage", 11, 19),
        ]
        reports += [
            (5, "outage", None, 19),
            (6, "closure", 20, 21),
            (None, "outage", 11, 19),
        ]
        notices = [
            (n, *fields, to_date(a), to_date(b))
            for n, (*fields, a, b) in enumerate(reports)
        ]
        bookings = spark.createDataFrame(
            [
                (hotel, to_date(n), None, None)
                for hotel in [*range(7), None]
                for n in (10, 20, 21, None)
            ],
            "hotel_id long, srch_ci date, srch_co date, channel string",
        )
        gaps = score_gaps(bookings, spark.createDataFrame(notices * 2, self.NOTICES))
        labels = ["outage", "closure", None, None, None, None, None]
        expected = [
            (hotel, to_date(10), to_date(20), 10, True, label)
            for hotel, label in enumerate(labels)
        ]
        assert_rows_equal(gaps.where("score > 0 AND score < 1").drop("score"), expected)

    def test_scores_ignore_own_notices_and_shift_slightly_with_others(
        self, spark, sample
    ):
        inputs = Inputs(spark, sample)
        notices = inputs.notices().where("kind = 'outage' OR kind = 'closure'")

        def compute_scores(train_notices):
            gaps = score_gaps(inputs.bookings(), train_notices).toPandas()
            return gaps.set_index(["hotel_id", "pred_ci"]).sort_index()

        before = compute_scores(notices.orderBy("notice_id").limit(45))
        hotel_id = int(before.reported.dropna().index[0][0])
        after = compute_scores(
            notices.orderBy("notice_id").limit(45).where(F.col("hotel_id") != hotel_id)
        )
        score_diff = (after.score - before.score).abs()
        assert score_diff[hotel_id].max() < 1e-9 and 0 < score_diff.mean() < 0.1
