"""The classifiers, their comparison and selection, and saved samples."""

import random

import pytest

from vidpulse.operators import models
from vidpulse.plans import training
from vidpulse.sources.tables import save_sample

SMALL = (
    models.Candidate("lr", "lr", {"maxIter": 20}),
    models.Candidate("rf", "rf", {"numTrees": 5, "maxDepth": 3}),
    models.Candidate("gbt", "gbt", {"maxIter": 3, "maxDepth": 3}),
)


@pytest.fixture(scope="module")
def videos(spark):
    """Videos whose label mostly follows their engagement; some figures are missing."""
    draw = random.Random(3)
    rows = []
    for i in range(300):
        engagement = draw.randrange(1000)
        authors = None if i % 20 == 0 else engagement // 2
        rows.append((f"v{i}", engagement, authors, int(engagement + draw.gauss(0, 80) > 700)))
    return spark.createDataFrame(rows, "video_id string, engagement_24h long, uniq_authors_est long, label int").cache()


@pytest.mark.parametrize("candidate", SMALL, ids=lambda c: c.name)
def test_classifier_scores_every_video(videos, candidate):
    rows = models.training_rows(videos)
    scored = models.scored_labels(models.fit(candidate, rows), rows).collect()
    assert len(scored) == 300
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in scored)
    truth = {r.video_id: r.label for r in videos.collect()}
    assert sum(truth[r.video_id] == r.prediction for r in scored) > 255


def test_comparison_and_front(videos):
    compared = models.compare_models(videos, SMALL)
    rows = training.select_models(compared).collect()
    assert {r.name for r in rows} == {"lr", "rf", "gbt"}
    share = videos.where("label = 1").count() / 300
    assert all(share < r.aucpr <= 1 and r.latency_ms > 0 and r.feat_count == 2 for r in rows)
    (mark,) = set(rows[0].asDict()) - {"name", "aucpr", "latency_ms", "feat_count"}
    for r in rows:
        beaten = any(
            o.aucpr >= r.aucpr and o.latency_ms <= r.latency_ms and (o.aucpr, o.latency_ms) != (r.aucpr, r.latency_ms)
            for o in rows
        )
        assert bool(r[mark]) is not beaten


def test_one_label_class_is_rejected(videos):
    with pytest.raises(ValueError, match="two label classes"):
        models.compare_models(videos.where("label = 0"), SMALL)


def test_saved_sample_replaces_the_target(spark, videos, scratch):
    save_sample(videos, f"{scratch}/sample", n=50)
    save_sample(videos, f"{scratch}/sample", n=20, order_by=["engagement_24h", "video_id"])
    got = spark.read.schema(videos.schema).json(f"{scratch}/sample")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        map(tuple, videos.orderBy("engagement_24h", "video_id").limit(20).collect()), key=str
    )
    save_sample(videos, f"{scratch}/all", n=1000)
    assert spark.read.json(f"{scratch}/all").count() == 300
