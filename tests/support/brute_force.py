"""In-memory NumPy reference implementations of the jobs that cannot be expressed in SQL."""

import hashlib
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

PENALTIES = (1, 10, 100, 1000, 10000)


def is_finite_vector(values) -> bool:
    return values is not None and None not in values and bool(np.isfinite(values).all())


def image_to_array(image: dict | None) -> np.ndarray | None:
    """Return the image as a (height, width, channels) array, or None if null or malformed."""
    if image is None or None in image.values() or not is_finite_vector(image["pixels"]):
        return None
    shape = image["height"], image["width"], image["channels"]
    is_valid_shape = min(shape) > 0 and shape[0] * shape[1] * shape[2] == len(
        image["pixels"]
    )
    return np.reshape(image["pixels"], shape) if is_valid_shape else None


def to_gray_vectors(images: np.ndarray) -> np.ndarray:
    return (images @ [0.299, 0.587, 0.114]).reshape(-1, 1024)


def patches(image: np.ndarray, normalize: bool = True) -> np.ndarray:
    """Extract flattened 6x6 patches, indexed by row and column and optionally normalized."""
    out_height = image.shape[0] - 5
    out_width = image.shape[1] - 5
    shifted = [
        image[y : y + out_height, x : x + out_width] for y in range(6) for x in range(6)
    ]
    patch_vectors = np.concatenate(shifted, axis=2).astype(float)
    if not normalize:
        return patch_vectors
    regularized_std = np.sqrt(patch_vectors.var(axis=2, ddof=1, keepdims=True) + 10)
    return (patch_vectors - patch_vectors.mean(axis=2, keepdims=True)) / regularized_std


def extract_all_patches(images: np.ndarray) -> np.ndarray:
    return np.reshape([patches(image) for image in images], (-1, 108))


def compute_pooled_features(
    images: np.ndarray, filters: np.ndarray, whitening=None
) -> np.ndarray:
    features = []
    for image in images:
        patch_vectors = patches(image).reshape(-1, 108)
        if whitening is not None:
            patch_vectors = (patch_vectors - whitening[0]) @ whitening[1]
        responses = (patch_vectors @ filters.T).reshape(27, 27, -1)
        rectified = np.maximum(
            0, np.concatenate([responses, -responses], axis=2) - 0.25
        )
        windows = (rectified[y : y + 14, x : x + 14] for y in (0, 13) for x in (0, 13))
        features.append([window.sum(axis=(0, 1)) for window in windows])
    return np.reshape(features, (-1, 8 * len(filters)))


def fit_zca(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(images) == 0:
        return np.zeros(108), np.eye(108) / np.sqrt(0.1)
    patch_vectors = extract_all_patches(images)
    u, variances, vt = np.linalg.svd(np.cov(patch_vectors.T) + 0.1 * np.eye(108))
    return patch_vectors.mean(axis=0), u / np.sqrt(variances) @ vt


def encode_targets(labels: np.ndarray) -> np.ndarray:
    return 2 * np.eye(10)[labels] - 1


def standardize_with_intercept(
    features: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    scaled = np.zeros_like(features)
    if train_mask.sum() > 1:
        x_train = features[train_mask]
        has_variance = (x_train.std(axis=0, ddof=1) > 1e-12) & (
            np.ptp(x_train, axis=0) > 0
        )
        x_train = x_train[:, has_variance]
        scaled[:, has_variance] = (
            features[:, has_variance] - x_train.mean(axis=0)
        ) / x_train.std(axis=0, ddof=1)
    return np.column_stack([np.ones(len(features)), scaled])


def fit_ridge(
    features: np.ndarray, labels: np.ndarray, penalty: float = 10
) -> np.ndarray:
    u, s, vt = np.linalg.svd(features, full_matrices=False)
    return vt.T * (s / (s**2 + penalty)) @ (u.T @ encode_targets(labels))


def fit_least_squares(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(features, encode_targets(labels), rcond=1e-6)[0]


def compute_ridge_scores(
    features, labels, train_mask, penalty: float = 10
) -> np.ndarray:
    scaled = standardize_with_intercept(features, train_mask)
    return scaled @ fit_ridge(scaled[train_mask], labels[train_mask], penalty)


def costs(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute the squared distance from each vector to each center, in batches of 500 vectors."""
    sq_distances = np.empty((len(vectors), len(centers)))
    for start in range(0, len(vectors), 500):
        for cluster_idx, center in enumerate(centers):
            differences = vectors[start : start + 500] - center
            sq_distances[start : start + 500, cluster_idx] = np.einsum(
                "nf,nf->n", differences, differences
            )
    return sq_distances


def run_lloyd(vectors: np.ndarray, centers: np.ndarray, iterations: int = 20):
    """Run Lloyd's k-means and return the final centers and the assignments that produced them."""
    centers = centers.copy()
    for _ in range(iterations):
        assignments = costs(vectors, centers).argmin(axis=1)
        for cluster_idx in np.unique(assignments):
            centers[cluster_idx] = vectors[assignments == cluster_idx].mean(axis=0)
    return centers, assignments


def build_cluster_rows(vectors: np.ndarray, centers: np.ndarray) -> list[dict]:
    sq_distances = costs(vectors, centers)
    costs_by_cluster = [
        sq_distances[sq_distances.argmin(axis=1) == i, i] for i in range(len(centers))
    ]
    return [
        dict(
            cluster_no=i,
            center=centers[i],
            n=len(member_costs),
            cost=member_costs.sum(),
        )
        for i, member_costs in enumerate(costs_by_cluster)
    ]


def compute_baseline_lloyd_cost(vectors: np.ndarray, k: int) -> float:
    """Return the k-means cost after 20 iterations, initialized from the first k distinct vectors."""
    init_indices = np.sort(np.unique(vectors, axis=0, return_index=True)[1])[:k]
    return (
        costs(vectors, run_lloyd(vectors, vectors[init_indices])[0]).min(axis=1).sum()
    )


def safe_divide(numerator: float, denominator: float) -> float | None:
    return float(numerator / denominator) if denominator else None


def errors(misclassified: np.ndarray) -> dict:
    return dict(
        n=len(misclassified),
        n_wrong=int(misclassified.sum()),
        error=safe_divide(misclassified.sum(), len(misclassified)),
    )


def build_weight_rows(weights: np.ndarray) -> list[dict]:
    return [
        dict(feature_no=f, class_no=c, weight=w)
        for (f, c), w in np.ndenumerate(weights)
    ]


class LabeledDataset:
    """Row keys, labels and values sorted by key, with train and test split masks."""

    def __init__(self, rows: list[dict], shape: tuple[int, ...]):
        self.rows = sorted(rows, key=lambda row: row["key"])
        self.keys = [row["key"] for row in self.rows]
        self.values = np.reshape(
            [row["values"] for row in self.rows], (-1, *shape)
        ).astype(float)
        labels = [
            row["label"] if row["label"] in range(10) else -1 for row in self.rows
        ]
        self.labels = np.array(labels, int)
        splits = np.array([row["split"] for row in self.rows], object)
        self.train = (splits == "train") & (self.labels >= 0)
        self.test = (splits == "test") & (self.labels >= 0)

    def sampled(self, percent: int) -> np.ndarray:
        seeded_keys = (
            f"42:{file_id}:{record_no}".encode() for file_id, record_no in self.keys
        )
        hashes = np.array(
            [int(hashlib.md5(key).hexdigest()[:8], 16) for key in seeded_keys]
        )
        return self.train & (hashes < percent / 100 * 2**32)

    def report(
        self, scores: np.ndarray, train_mask=None, mse: bool = False, **key_columns
    ) -> list[dict]:
        metrics = []
        misclassified = scores.argmax(axis=1) != self.labels
        masks = dict(
            train=self.train if train_mask is None else train_mask, test=self.test
        )
        for split, mask in masks.items():
            row = dict(key_columns, split=split, **errors(misclassified[mask]))
            sq_errors = (scores[mask] - encode_targets(self.labels[mask])) ** 2
            metrics.append(
                dict(row, mse=safe_divide(sq_errors.sum(), sq_errors.size))
                if mse
                else row
            )
        return metrics


class BruteForce:
    """Compute expected results in memory from a data directory, one method per deterministic job."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._features = {}

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def matrix(self, table_name: str, matrix_name: str) -> np.ndarray:
        rows = sorted(tuple(row.values()) for row in self.table(table_name))
        return np.array([values for name, _, values in rows if name == matrix_name])

    def bank(self, name: str = "base") -> np.ndarray:
        return self.matrix("filter_banks", name)

    @cached_property
    def files(self) -> LabeledDataset:
        rows = []
        for file in self.table("image_files"):
            content = np.frombuffer(file["file_bytes"] or b"", np.uint8)
            for record_no in range(len(content) // 3073):
                key = (file["file_id"], record_no)
                record = content[record_no * 3073 :][:3073]
                pixels = record[1:].reshape(3, 32, 32).transpose(1, 2, 0)
                rows.append(dict(file, key=key, label=record[0], values=pixels))
        return LabeledDataset([row for row in rows if row["label"] < 10], (32, 32, 3))

    @cached_property
    def any_images(self) -> list[dict]:
        rows = self.table("labeled_images")
        return [
            dict(row, key=row["image_id"], values=image_to_array(row["image"]))
            for row in rows
        ]

    @cached_property
    def images(self) -> LabeledDataset:
        shape = (32, 32, 3)
        return LabeledDataset(
            [row for row in self.any_images if np.shape(row["values"]) == shape], shape
        )

    @cached_property
    def vectors(self) -> LabeledDataset:
        rows = [
            row
            for row in self.table("training_rows")
            if is_finite_vector(row["features"])
        ]
        rows = [dict(row, key=row["row_id"], values=row["features"]) for row in rows]
        return LabeledDataset([row for row in rows if len(row["values"]) == 64], (64,))

    def file_features(self, bank_name: str = "base") -> np.ndarray:
        if bank_name not in self._features:
            self._features[bank_name] = compute_pooled_features(
                self.files.values, self.bank(bank_name)
            )
        return self._features[bank_name]

    def conv_scores(
        self, features: np.ndarray, train_mask=None, penalty: float = 10
    ) -> np.ndarray:
        train_mask = self.files.train if train_mask is None else train_mask
        return compute_ridge_scores(features, self.files.labels, train_mask, penalty)

    @cached_property
    def pixel_weights(self) -> np.ndarray:
        dataset = self.files
        return fit_least_squares(
            to_gray_vectors(dataset.values[dataset.train]),
            dataset.labels[dataset.train],
        )

    @cached_property
    def pixel_scores(self) -> np.ndarray:
        return to_gray_vectors(self.files.values) @ self.pixel_weights

    def pixel_classifier(self):
        return self.files.report(self.pixel_scores)

    def pixel_confusion_matrix(self):
        labels = self.files.labels[self.files.test]
        counts = Counter(zip(labels, self.pixel_scores[self.files.test].argmax(axis=1)))
        return [
            dict(
                label=label,
                prediction=pred,
                n=counts[label, pred],
                share=safe_divide(counts[label, pred], sum(labels == label)),
            )
            for label, pred in np.ndindex(10, 10)
        ]

    def stream_image_predictions(self):
        scores = to_gray_vectors(self.images.values) @ self.pixel_weights
        predictions = dict(zip(self.images.keys, scores.argmax(axis=1)))
        keys = (row["key"] for row in self.any_images)
        return [dict(image_id=key, prediction=predictions.get(key)) for key in keys]

    def conv_holdout_error(self):
        sample_mask = self.files.sampled(20)
        return self.files.report(
            self.conv_scores(self.file_features(), sample_mask), sample_mask, mse=True
        )

    def conv_classifier(self):
        train_metrics, _ = self.conv_holdout_error()
        return [
            {name: value for name, value in train_metrics.items() if name != "split"}
        ]

    def _per_image(self, **columns: np.ndarray) -> list[dict]:
        """Return one row per image, with the given columns null unless it is a valid 32x32x3 image."""
        values_by_key = dict(zip(self.images.keys, zip(*columns.values())))
        nulls = [None] * len(columns)
        keys = (row["key"] for row in self.any_images)
        return [
            dict(image_id=key, **dict(zip(columns, values_by_key.get(key, nulls))))
            for key in keys
        ]

    def _predictions(self, file_features: np.ndarray, whitening=None):
        n_file_records = len(self.files.keys)
        padding = np.zeros(len(self.images.keys), bool)
        features = np.vstack(
            [
                file_features,
                compute_pooled_features(self.images.values, self.bank(), whitening),
            ]
        )
        labels = np.append(self.files.labels, padding)
        train_mask = np.append(self.files.train, padding)
        scores = compute_ridge_scores(features, labels, train_mask)[n_file_records:]
        return self._per_image(
            prediction=scores.argmax(axis=1), score=scores.max(axis=1)
        )

    def saved_model_predictions(self):
        return self._predictions(self.file_features())

    @cached_property
    def train_whitening(self):
        return fit_zca(self.files.values[self.files.train])

    @cached_property
    def whitened_file_features(self) -> np.ndarray:
        return compute_pooled_features(
            self.files.values, self.bank(), self.train_whitening
        )

    def whitened_model_predictions(self):
        return self._predictions(self.whitened_file_features, self.train_whitening)

    @cached_property
    def pixel_centers(self) -> np.ndarray:
        return run_lloyd(
            to_gray_vectors(self.files.values), self.matrix("center_sets", "pixels")
        )[0]

    def saved_cluster_assignments(self):
        sq_distances = costs(to_gray_vectors(self.images.values), self.pixel_centers)
        return self._per_image(
            prediction=sq_distances.argmin(1), distance=np.sqrt(sq_distances.min(1))
        )

    def image_file_export(self):
        rows = []
        for row, label, pixels in zip(
            self.images.rows, self.images.labels, self.images.values
        ):
            fits_uint8 = np.isin(pixels, range(256)).all()
            if row["split"] in ("train", "test") and label >= 0 and fits_uint8:
                record = bytes([label, *pixels.transpose(2, 0, 1).astype(int).ravel()])
                digest = hashlib.md5(record).hexdigest()
                rows.append(dict(split=row["split"], label=label, record_md5=digest))
        return rows

    def classifier_comparison(self):
        model_scores = (self.pixel_scores, self.conv_scores(self.file_features()))
        correct_masks = [
            (scores.argmax(axis=1) == self.files.labels)[self.files.test]
            for scores in model_scores
        ]
        counts = Counter(zip(*correct_masks))
        outcomes = (False, True)
        return [
            dict(pixel_right=a, conv_right=b, n=counts[a, b])
            for a in outcomes
            for b in outcomes
        ]

    def penalty_sweep(self):
        scores = {
            penalty: self.conv_scores(self.file_features(), penalty=penalty)
            for penalty in PENALTIES
        }
        reports = (
            self.files.report(scores[penalty], mse=True, penalty=penalty)
            for penalty in PENALTIES
        )
        return [row for report in reports for row in report]

    def filter_count_sweep(self):
        return [
            dict(
                bank_name=name,
                split=row["split"],
                n_features=8 * len(self.bank(name)) + 1,
            )
            | row
            for name in ("small", "medium", "base")
            for row in self.files.report(self.conv_scores(self.file_features(name)))
        ]

    def sample_fraction_sweep(self):
        rows, dataset = [], self.files
        for percent in (5, 20, 50, 100):
            sample_mask = dataset.sampled(percent)
            misclassified = (
                self.conv_scores(self.file_features(), sample_mask).argmax(axis=1)
                != dataset.labels
            )
            rows.append(
                dict(
                    percent=percent,
                    n_train=sample_mask.sum(),
                    **errors(misclassified[dataset.test]),
                )
            )
        return rows

    def whitened_conv_classifier(self):
        return self.files.report(self.conv_scores(self.whitened_file_features))

    def learned_vocabulary_classifier(self):
        filters, _ = run_lloyd(
            extract_all_patches(self.files.values[self.files.train]),
            self.bank("medium"),
            5,
        )
        return self.files.report(
            self.conv_scores(compute_pooled_features(self.files.values, filters))
        )

    def conv_feature_store(self):
        rows = zip(
            self.images.rows, compute_pooled_features(self.images.values, self.bank())
        )
        return [
            dict(image_id=row["key"], label=row["label"], features=vector)
            for row, vector in rows
        ]

    def stream_conv_features(self):
        rows = zip(self.files.keys, self.files.labels, self.file_features())
        return [
            dict(file_id=f, record_no=r, label=label, features=v)
            for (f, r), label, v in rows
        ]

    def whitened_conv_features(self):
        features = compute_pooled_features(
            self.images.values, self.bank(), fit_zca(self.images.values)
        )
        return [
            dict(image_id=key, features=vector)
            for key, vector in zip(self.images.keys, features)
        ]

    def convolve(self, normalize: bool = False):
        rows, filters = [], self.bank("small")
        for row in self.any_images:
            image = row["values"]
            if image is not None and image.shape[2] == 3 and min(image.shape[:2]) >= 6:
                responses = patches(image, normalize) @ filters.T
                shape = dict(zip(("height", "width", "channels"), responses.shape))
                rows.append(
                    dict(image_id=row["key"], **shape, pixels=responses.reshape(-1))
                )
        return rows

    def convolve_normalized(self):
        return self.convolve(normalize=True)

    def zca_fit(self):
        n_patches, (mean, matrix) = 729 * len(self.images.keys), fit_zca(
            self.images.values
        )
        return [
            dict(element_no=i, n_patches=n_patches, mean=mean[i], weights=matrix[i])
            for i in range(108 if n_patches else 0)
        ]

    def patch_vocabulary(self):
        centers, assignments = run_lloyd(
            extract_all_patches(self.images.values), self.bank("medium"), 5
        )
        return [
            dict(filter_no=i, weights=center, n_patches=(assignments == i).sum())
            for i, center in enumerate(centers)
        ]

    def least_squares_fit(self):
        dataset = self.vectors
        return build_weight_rows(
            fit_least_squares(
                dataset.values[dataset.train], dataset.labels[dataset.train]
            )
        )

    def ridge_fit(self):
        dataset = self.vectors
        return build_weight_rows(
            fit_ridge(dataset.values[dataset.train], dataset.labels[dataset.train])
        )

    def stream_ridge_fit(self):
        dataset = self.vectors
        train_mask = self.vectors.train
        return build_weight_rows(
            fit_ridge(
                standardize_with_intercept(dataset.values, train_mask)[train_mask],
                dataset.labels[train_mask],
            )
        )

    def ridge_cross_validation(self):
        dataset, metrics = self.vectors, []
        folds = np.array(dataset.keys) % 5
        for penalty in PENALTIES:
            misclassified = []
            for fold in range(5):
                train_mask = dataset.train & (folds != fold)
                scores = compute_ridge_scores(
                    dataset.values, dataset.labels, train_mask, penalty
                )
                misclassified.extend(
                    (scores.argmax(axis=1) != dataset.labels)[
                        dataset.train & (folds == fold)
                    ]
                )
            metrics.append(dict(penalty=penalty, **errors(np.array(misclassified))))
        best = min(reversed(metrics), key=lambda row: row["n_wrong"])
        return [dict(row, is_best=row is best) for row in metrics]

    def ridge_daily_refit(self):
        dataset, metrics = self.vectors, []
        valid_indices = [
            i
            for i, row in enumerate(dataset.rows)
            if row["captured_at"] and dataset.labels[i] >= 0
        ]
        days = np.array([dataset.rows[i]["captured_at"].date() for i in valid_indices])
        features = dataset.values[valid_indices]
        labels = dataset.labels[valid_indices]
        for day in set(days):
            weights = fit_ridge(features[days < day], labels[days < day])
            misclassified = ((features @ weights).argmax(axis=1) != labels)[days == day]
            metrics.append(
                dict(
                    capture_day=day, n_train=(days < day).sum(), **errors(misclassified)
                )
            )
        return metrics

    def kmeans_from_centers(self):
        centers, _ = run_lloyd(
            self.vectors.values, self.matrix("center_sets", "vectors")
        )
        return build_cluster_rows(self.vectors.values, centers)

    def cluster_accuracy(self):
        features = to_gray_vectors(self.files.values)
        centers = self.pixel_centers
        counts = np.zeros((10, 10), int)
        np.add.at(
            counts, (costs(features, centers).argmin(axis=1), self.files.labels), 1
        )
        accuracy = safe_divide(counts.max(axis=1).sum(), counts.sum())
        return [
            dict(
                cluster_no=i,
                n=row.sum(),
                majority_label=row.argmax() if row.any() else None,
            )
            | dict(n_majority=row.max(), accuracy=accuracy)
            for i, row in enumerate(counts)
        ]

    def cluster_holdout_error(self):
        dataset = self.vectors
        centers, _ = run_lloyd(
            dataset.values[dataset.train], self.matrix("center_sets", "vectors")
        )
        assignments = costs(dataset.values, centers).argmin(axis=1)
        counts = np.zeros((10, 10))
        np.add.at(
            counts, (assignments[dataset.train], dataset.labels[dataset.train]), 1
        )
        return dataset.report(counts[assignments])

    def cluster_silhouette(self):
        vectors = self.vectors.values
        assignments = costs(vectors, self.matrix("center_sets", "vectors")).argmin(
            axis=1
        )
        sizes = np.bincount(assignments)
        scores = np.zeros(len(vectors))
        for i, (vector, cluster_idx) in enumerate(zip(vectors, assignments)):
            sq_distance_sums = np.bincount(
                assignments, ((vectors - vector) ** 2).sum(axis=1)
            )
            inter_dists = [
                sq_distance_sums[c] / sizes[c]
                for c in np.flatnonzero(sizes)
                if c != cluster_idx
            ]
            if sizes[cluster_idx] > 1 and inter_dists:
                intra_dist = sq_distance_sums[cluster_idx] / (sizes[cluster_idx] - 1)
                scores[i] = (min(inter_dists) - intra_dist) / max(
                    min(inter_dists), intra_dist
                )
        has_multiple_clusters = np.count_nonzero(sizes) > 1
        return [
            dict(cluster_no=c, n=sizes[c])
            | dict(
                silhouette=(
                    scores[assignments == c].mean() if has_multiple_clusters else None
                )
            )
            for c in np.flatnonzero(sizes)
        ]
