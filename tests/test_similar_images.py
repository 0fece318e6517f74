"""The search for similar images against all pairs of images."""

import random
from collections import defaultdict

import pytest
from histograph.plans import pixel_reports as PR
from tests.oracle import duck

SCHEMA = "image_id long, red long, green long, blue long"


def share_right(rows, expected):
    """Share of found rows within each image's true fifth-smallest distance; each has to be as many as expected."""
    found, true = defaultdict(dict), defaultdict(list)
    for image, other, distance in rows:
        found[image][other] = distance
    for image, _, distance in expected:
        true[image].append(distance)
    assert {i: len(x) for i, x in found.items()} == {i: len(x) for i, x in true.items()}
    right = [d <= max(true[i]) + 1e-9 for i, x in found.items() for d in x.values()]
    return sum(right) / len(right)


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_nearly_all_rows_equal_the_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(PR.SIMILAR_IMAGES_SQL).fetchall()
    rows = [tuple(r) for r in PR.similar_images(spark, data_dir).collect()]
    assert share_right(rows, expected) >= 0.95
