"""Synthetic test tables, including intentionally malformed rows."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_FLOATS = pa.list_(pa.float32())
_DOUBLES = pa.list_(pa.float64())
_DIMENSION_FIELDS = dict(height=_INT, width=_INT, channels=_INT)
_CAPTURE_FIELDS = dict(
    source_id=_ID, split=_TEXT, captured_at=_TIME, arrived_at=_TIME, label=_INT
)
_FILE_FIELDS = dict(file_id=_ID, file_path=_TEXT, source_id=_ID, split=_TEXT)
SCHEMAS = {
    "image_files": dict(
        **_FILE_FIELDS, written_at=_TIME, arrived_at=_TIME, file_bytes=pa.binary()
    ),
    "labeled_images": dict(
        image_id=_ID,
        **_CAPTURE_FIELDS,
        image=pa.struct(dict(_DIMENSION_FIELDS, pixels=_FLOATS)),
    ),
    "feature_maps": dict(
        map_id=_ID,
        source_id=_ID,
        image=pa.struct(dict(_DIMENSION_FIELDS, pixels=_DOUBLES)),
    ),
    "training_rows": dict(row_id=_ID, **_CAPTURE_FIELDS, features=_FLOATS),
    "label_feed": dict(
        label_id=_ID, row_id=_ID, labeled_at=_TIME, arrived_at=_TIME, indicators=_FLOATS
    ),
    "filter_banks": dict(bank_name=_TEXT, filter_no=_INT, weights=_DOUBLES),
    "linear_models": dict(model_name=_TEXT, class_no=_INT, weights=_DOUBLES),
    "center_sets": dict(set_name=_TEXT, cluster_no=_INT, center=_DOUBLES),
}

_CLASS_IMAGES = np.random.default_rng(1).integers(0, 100, (10, 32, 32, 3))
_CLASS_VECTORS = np.random.default_rng(2).normal(size=(10, 64))


def make_timestamp(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_class_image(label: int, seed: int) -> np.ndarray:
    """Return a noisy 32x32x3 image for the given class."""
    return _CLASS_IMAGES[label % 10] + np.random.default_rng(seed).integers(
        0, 157, (32, 32, 3)
    )


def record(label: int, pixels: np.ndarray) -> bytes:
    return bytes([label]) + pixels.astype(np.uint8).transpose(2, 0, 1).tobytes()


def make_records(count: int, seed: int) -> bytes:
    return b"".join(
        record(i % 10, make_class_image(i, seed + i)) for i in range(seed, seed + count)
    )


def image(pixels: np.ndarray, /, **changes) -> dict:
    height, width, channels = pixels.shape
    values = pixels.reshape(-1).astype(float).tolist()
    return dict(height=height, width=width, channels=channels, pixels=values) | changes


def make_malformed_images(pixels: np.ndarray) -> list[dict | None]:
    values = image(pixels)["pixels"]
    return [
        None,
        image(pixels, height=None),
        image(pixels, pixels=None),
        image(pixels, height=0, pixels=[]),
        image(pixels, height=-pixels.shape[0], width=-pixels.shape[1]),
        image(pixels, height=2**31 - 1, width=2**31 - 1, channels=2**31 - 1),
        image(pixels, pixels=values[:-1]),
        *(
            image(pixels, pixels=[*values[:-1], invalid])
            for invalid in (None, NAN, INF, -INF)
        ),
    ]


def make_class_vector(label: int, seed: int) -> list[float]:
    """Return a noisy class vector with one zero, one constant and one duplicated feature."""
    values = _CLASS_VECTORS[label % 10] + 2.5 * np.random.default_rng(seed).normal(
        size=64
    )
    values[3], values[7], values[11] = 0, 300.1, values[10]
    return values.tolist()


def make_indicator_vector(label: int, off: float = -1.0) -> list[float]:
    return [1.0 if class_no == label else off for class_no in range(10)]


def make_delivery(file_id, path, content, split="train", written=0) -> dict:
    timestamps = dict(
        written_at=make_timestamp(written), arrived_at=make_timestamp(abs(file_id))
    )
    return dict(
        file_id=file_id, file_path=path, split=split, **timestamps, file_bytes=content
    )


def _make_image_files() -> list[dict]:
    black = np.zeros((32, 32, 3))
    red = np.zeros((32, 32, 3)) + [255, 0, 0]
    mislabeled = record(10, make_class_image(0, 1)) + record(
        255, make_class_image(1, 2)
    )
    return [
        make_delivery(
            1, "rig/large.bin", make_records(50, 0) + make_records(2, 0) * 10
        ),
        make_delivery(
            -2, "rig/b.bin", mislabeled + make_records(9, 100) + b"\x03\xff\x80"
        ),
        make_delivery(
            3,
            "rig/B.bin",
            make_records(8, 200) + record(3, black) + record(4, red),
            written=5,
        ),
        make_delivery(4, "rig/B.bin", make_records(3, 300), written=1),
        make_delivery(5, "rig/b.bin", make_records(2, 400)),
        make_delivery(6, "A/missing.bin", None),
        make_delivery(7, "A/empty.bin", b""),
        make_delivery(8, "A/one byte.bin", b"\x07", "test"),
        make_delivery(9, "rig/é.bin", make_records(20, 500) + record(0, black), "test"),
        make_delivery(
            10,
            "rig/é.bin",
            mislabeled + make_records(10, 600) + record(5, black),
            "test",
        ),
        make_delivery(11, "rig/\U0001f4f7.bin", make_records(3, 700), "test "),
        make_delivery(12, "rig/～.bin", make_records(3, 800), "Train"),
        make_delivery(13, "rig/large.bin", None, written=9),
        make_delivery(14, "rig/～.bin", b"", None, written=9),
        make_delivery(15, "rig/c.bin", make_records(4, 900)[:-1], None),
    ]


def _make_labeled_images() -> list[dict]:
    rng = np.random.default_rng(3)
    shapes = [
        (4, 5, 3),
        (6, 6, 3),
        (24, 40, 3),
        (16, 64, 3),
        (32, 32, 1),
        (32, 32, 4),
        (1, 1, 3),
    ]
    images = [
        *(image(make_class_image(i, 1000 + i)) for i in range(14)),
        *[image(make_class_image(2, 77))] * 12,
        image(np.full((32, 32, 3), 9)),
        image(make_class_image(1, 5) * 40 - 3000),
        image(make_class_image(1, 5) + 1_000_000),
        *(image(rng.integers(0, 256, shape)) for shape in shapes),
        *make_malformed_images(make_class_image(0, 0)),
    ]
    labels = [*range(10), None, -1, 10]
    splits = ["train", "test", None, "spare"]
    return [
        dict(
            image_id=7 * i - 20,
            split=splits[i % 4],
            arrived_at=make_timestamp(i),
            label=labels[i % 13],
        )
        | dict(image=img)
        for i, img in enumerate(images)
    ]


def _make_feature_maps() -> list[dict]:
    rng = np.random.default_rng(4)
    shapes = [
        (27, 27, 1),
        (27, 27, 3),
        (14, 14, 2),
        (13, 30, 2),
        (41, 28, 2),
        (19, 53, 1),
    ]
    images = [image(rng.normal(size=shape)) for shape in shapes]
    images += [
        image(-1 - rng.random((27, 27, 1))),
        *make_malformed_images(np.ones((27, 27, 2))),
    ]
    maps = [dict(map_id=i, image=img) for i, img in enumerate(images)]
    return maps + [maps[1]] * 9 + [maps[-1]]


def _make_training_rows() -> list[dict]:
    valid = make_class_vector(0, 0)
    malformed = [
        None,
        [],
        valid[:-1],
        valid * 2,
        *([invalid, *valid[1:]] for invalid in (None, NAN, INF, -INF)),
    ]
    features = (
        [make_class_vector(i, i) for i in range(300)]
        + [make_class_vector(4, 4)] * 160
        + malformed
    )
    splits = ["train"] * 8 + ["test", "test", None, "Train", "test "]
    rows = [
        dict(
            row_id=3 * i - 100,
            source_id=[1, 1, 2, None, i % 7][i % 5],
            split=splits[i % 13],
        )
        | dict(
            captured_at=make_timestamp(i % 120),
            arrived_at=make_timestamp(i),
            label=i % 10,
            features=vector,
        )
        for i, vector in enumerate(features)
    ]
    edge_timestamps = [
        None,
        make_timestamp(24, microseconds=-1),
        make_timestamp(days=-20_000, microseconds=-1),
        make_timestamp(days=400),
    ]
    for row, timestamp in zip(rows[5::40], edge_timestamps):
        row["captured_at"] = timestamp
    for row, label in zip(rows[9::30], [None, -1, 10] * 3):
        row["label"] = label
    rows[8]["features"] = [0.0] * 64
    rows[-1]["captured_at"] = make_timestamp(days=30)
    return rows


def _make_label_feed(rows: list[dict]) -> list[dict]:
    def make_event(row_index: int, indicators, **delay: float) -> dict:
        labeled_at = (rows[row_index]["captured_at"] or START_TIME) + timedelta(**delay)
        return dict(
            row_id=rows[row_index]["row_id"],
            labeled_at=labeled_at,
            indicators=indicators,
        )

    invalid = [
        None,
        [],
        make_indicator_vector(1)[:-1],
        make_indicator_vector(1) + [0.0],
        make_indicator_vector(10),
        [1.0] * 10,
        [0.99999] * 10,
    ]
    feed = [
        *(
            make_event(i, make_indicator_vector(i % 9, off=0.0), hours=i % 30)
            for i in range(0, len(rows), 7)
        ),
        *(
            make_event(200, make_indicator_vector(i % 10), hours=i % 4)
            for i in range(50)
        ),
        *(make_event(30, indicators, hours=1) for indicators in invalid),
        make_event(31, [None, NAN, *make_indicator_vector(2)[2:]], seconds=1.999999),
        make_event(32, make_indicator_vector(1), microseconds=-1),
        make_event(33, make_indicator_vector(1), hours=24),
        make_event(34, make_indicator_vector(1), hours=24, microseconds=1),
        make_event(5, make_indicator_vector(3)),
        make_event(9, make_indicator_vector(3)),
        make_event(36, make_indicator_vector(1)) | dict(labeled_at=None),
        make_event(37, make_indicator_vector(1)) | dict(row_id=None),
        make_event(38, make_indicator_vector(1)) | dict(row_id=10**12),
    ]
    arrival_hours = np.random.default_rng(5).integers(0, len(rows), len(feed)).tolist()
    feed = [
        dict(event, label_id=i, arrived_at=make_timestamp(arrival_hours[i]))
        for i, event in enumerate(feed)
    ]
    return feed + feed[::11]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rows = _make_training_rows()
    return {
        "image_files": _make_image_files(),
        "labeled_images": _make_labeled_images(),
        "feature_maps": _make_feature_maps(),
        "training_rows": rows,
        "label_feed": _make_label_feed(rows),
    }


def _make_parameter_tables() -> dict[str, list[dict]]:
    """Build small filter banks, linear models and cluster centers.

    One model has two classes with identical weights, and one center set
    contains a duplicate and an outlier.
    """
    rng = np.random.default_rng(6)
    bank_sizes = dict(small=3, medium=6, base=12, wide=40)
    models = {
        name: _CLASS_VECTORS * (np.arange(64) != 7)
        + noise * rng.normal(size=(10, 64)) / 300
        for name, noise in dict(starter=9, previous=20, current=1).items()
    }
    models["starter"][6] = models["starter"][2]
    vectors = np.array([make_class_vector(label, 5000 + label) for label in range(10)])
    vectors[8], vectors[5] = vectors[1], 1e7
    pixels = np.array(
        [make_class_image(label, label).mean(axis=2).reshape(-1) for label in range(10)]
    )
    matrices = {
        "filter_banks": {
            name: rng.normal(size=(size, 108)) for name, size in bank_sizes.items()
        },
        "linear_models": models,
        "center_sets": dict(vectors=vectors, pixels=pixels),
    }
    return {
        table_name: [
            dict(zip(SCHEMAS[table_name], (name, row_index, values)))
            for name, matrix in matrices_by_name.items()
            for row_index, values in reversed(list(enumerate(matrix.tolist())))
        ]
        for table_name, matrices_by_name in matrices.items()
    }


def table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_data_dir(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given tables and the parameter tables as Parquet; write all others empty."""
    data_dir.mkdir(exist_ok=True)
    tables = _make_parameter_tables() | tables
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)
