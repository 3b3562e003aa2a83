"""Window definitions and the watermark delay, shared by batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


@dataclass(frozen=True)
class Windowing:
    """Half-open, epoch-aligned windows of ``size`` seconds, starting every ``slide`` seconds."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"need 0 < slide <= size, got slide={self.slide}, size={self.size}"
            )

    @classmethod
    def tumbling(cls, size: int) -> Windowing:
        return cls(size, size)


EVERY_MINUTE = Windowing.tumbling(MINUTE)
EVERY_HOUR = Windowing.tumbling(HOUR)
SLIDING_15_MINUTES = Windowing(15 * MINUTE, 5 * MINUTE)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature window definitions and the watermark delay in seconds."""

    user_window: Windowing = EVERY_MINUTE
    content_window: Windowing = SLIDING_15_MINUTES
    delay: int = 30

    def __post_init__(self) -> None:
        if self.delay < 0:
            raise ValueError(f"the watermark delay can't be negative, got {self.delay}")

    @property
    def windowings(self) -> tuple[Windowing, Windowing]:
        return self.user_window, self.content_window

    @property
    def longest_window(self) -> int:
        return max(windowing.size for windowing in self.windowings)


DEFAULTS = FeatureSettings()
