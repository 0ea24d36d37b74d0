"""Check that the cheaper raw-patch clustering yields the same totals as normalized patches."""

import numpy as np
import pytest
from pixelmill.operators.centers import Centers
from pixelmill.operators.convolution import Patches

_RNG = np.random.default_rng(0)
_NOISE = _RNG.integers(0, 256, (3, 3, 16, 12), np.uint8)
_POINTS = _RNG.normal(size=(300, 108))
IMAGES = {
    "noise": _NOISE,
    "flat": np.full_like(_NOISE, 255),
    "nearly flat": _NOISE | 254,
    "fractions": _NOISE.astype(np.float32) / 7 + 1e5,
    "huge": (_NOISE.astype(np.float32) - 128) * 2e36,
}
CENTERS = {
    "many": _POINTS,
    "one": _POINTS[:1],
    "copies": np.tile(_POINTS[:3], (2, 1)),
    "nearly equal": _POINTS[0] + 1e-7 * _POINTS[1:9],
    "huge": np.vstack([1e60 * _POINTS[0], _POINTS[1:4]]),
}


@pytest.mark.parametrize("images", IMAGES)
@pytest.mark.parametrize("centers", CENTERS)
def test_raw_patch_totals_match_normalized_patch_totals(images, centers):
    planes = IMAGES[images]
    cluster_centers = Centers(CENTERS[centers])
    for patches, with_costs in [(Patches(), False), (Patches(stride=2), True)]:
        expected = cluster_centers.totals(patches.of(planes).T, with_costs)
        actual = cluster_centers.totals(patches.raw(planes), with_costs)
        np.testing.assert_array_equal(actual[:, 0], expected[:, 0])
        np.testing.assert_allclose(actual, expected, rtol=1e-12, atol=1e-9)
