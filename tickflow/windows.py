"""Window lengths and their labels.

Statistics are computed over epoch-aligned tumbling windows. A tick at ``t``
belongs to ``[floor(t/L)*L, floor(t/L)*L + L)``; the window is identified by
its end and a short length label.
"""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000

# The six default window lengths, shortest first: (short label, seconds).
LENGTHS: tuple[tuple[str, int], ...] = (
    ("30s", 30),
    ("1m", 60),
    ("5m", 300),
    ("15m", 900),
    ("30m", 1800),
    ("1h", 3600),
)

# Long labels accepted on input, mapped to their short forms.
LONG_LABELS: dict[str, str] = {
    "30 seconds": "30s",
    "1 minute": "1m",
    "5 minutes": "5m",
    "15 minutes": "15m",
    "30 minutes": "30m",
    "1 hour": "1h",
}

SHORT_LABELS: tuple[str, ...] = tuple(label for label, _ in LENGTHS)


def label_for_seconds(seconds: int) -> str:
    """Short label of a length: a default length's label, else ``<seconds>s``."""
    for label, length in LENGTHS:
        if length == seconds:
            return label
    return f"{int(seconds)}s"


def lengths_of(labels_or_seconds=None) -> tuple[tuple[str, int], ...]:
    """Normalise a selection of lengths given as labels or seconds."""
    if labels_or_seconds is None:
        return LENGTHS
    out = []
    by_label = dict(LENGTHS)
    for item in labels_or_seconds:
        if isinstance(item, str):
            label = LONG_LABELS.get(item, item)
            if label not in by_label:
                raise ValueError(f"unknown window label: {item!r}")
            out.append((label, by_label[label]))
        else:
            seconds = int(item)
            if seconds <= 0:
                raise ValueError("window length must be positive")
            out.append((label_for_seconds(seconds), seconds))
    return tuple(sorted(set(out), key=lambda pair: pair[1]))
