"""A brute-force model of watermarked sliding-window aggregation in micro-batches.

Batch n drops a reading from a window whose end is at or before W(n-2); batch n
emits windows whose end is at or before W(n-1); W(k) is the greatest reading time
of batches 0..k, in whole milliseconds, minus the delay. Means are exact.
"""

from decimal import Decimal
from fractions import Fraction
import math

US = 1_000_000


def windows_of(ts_us, length_s=60, slide_s=30):
    floor = ts_us - ts_us % (slide_s * US)
    out = []
    for j in range(-(-length_s // slide_s)):
        start = floor - j * slide_s * US
        if ts_us < start + length_s * US:
            out.append(start)
    return out


def exact_mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return float("nan")
    total = sum(Fraction(Decimal(repr(v))) for v in vals)
    return float(total / len(vals))


def run(batches, delay_s=10, length_s=60, slide_s=30):
    """batches: list of lists of (ts_us, temperature, humidity); ts_us may be None.

    Returns {window_start_us: (t_avg, h_avg, n)} for emitted windows.
    """
    marks = []
    top = None
    state, emitted = {}, {}
    for n, batch in enumerate(batches):
        late = marks[n - 2] if n >= 2 else None
        for ts, t, h in batch:
            if ts is None:
                continue
            for start in windows_of(ts, length_s, slide_s):
                end = start + length_s * US
                if late is not None and end <= late:
                    continue
                state.setdefault(start, []).append((t, h))
        close = marks[n - 1] if n >= 1 else None
        if close is not None:
            for start in sorted(state):
                if start + length_s * US <= close and start not in emitted:
                    rows = state[start]
                    emitted[start] = (exact_mean([r[0] for r in rows]), exact_mean([r[1] for r in rows]), len(rows))
        times = [ts for ts, _, _ in batch if ts is not None]
        if times:
            top = max(times + ([top] if top is not None else []))
        marks.append(None if top is None else (top // 1000) * 1000 - delay_s * US)
    return emitted
