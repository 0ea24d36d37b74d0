"""Image shapes, binary record layout and sliding window definitions."""

from dataclasses import dataclass

N_CLASSES = 10
TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)


@dataclass(frozen=True)
class ImageShape:
    """Image dimensions. The flat index of (y, x, c) is (y * width + x) * channels + c."""

    height: int
    width: int
    channels: int

    def __post_init__(self):
        if min(self.height, self.width, self.channels) < 1:
            raise ValueError(f"image dimensions must be positive: {self}")

    @property
    def size(self) -> int:
        """Number of values in an image."""
        return self.height * self.width * self.channels

    @property
    def record_bytes(self) -> int:
        """Length of a binary record: one label byte, then one row-major plane per channel."""
        return 1 + self.size


@dataclass(frozen=True)
class Windows:
    """Square sliding windows that start at multiples of `stride` and must fit without padding."""

    size: int
    stride: int = 1

    def __post_init__(self):
        if min(self.size, self.stride) < 1:
            raise ValueError(f"window size and stride must be positive: {self}")

    def starts(self, length: int) -> range:
        """Return the window start offsets along an axis of the given length."""
        return range(0, length - self.size + 1, self.stride)


# Image shape of the public CIFAR-10 binary format, and matching featurizer settings.
STANDARD_SHAPE = ImageShape(height=32, width=32, channels=3)
PATCH_SIZE = 6
PATCH_VARIANCE_OFFSET = 10.0
RECTIFIER_THRESHOLD = 0.25
POOLING_WINDOWS = Windows(size=14, stride=13)
