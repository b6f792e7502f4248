"""The firing rule of the emotion-window trigger, per window and emotion.

The clock is the topic's publish time. For a window ``[start, end)`` with allowed lateness L:

* EARLY (clock < end): fire the pending rows when 5 are pending, or 10 s after the first
  of them arrived.
* ON_TIME: when the clock reaches ``end``, fire whatever is pending.
* LATE (end <= clock < end + L): fire when at least 2 are pending and 20 s have passed
  since the first of them.
* FINAL: when the clock reaches ``end + L``, fire whatever is pending; later rows are dropped.

Panes discard: each holds only rows not fired before. Empty panes are never emitted.
:class:`PaneState` holds one key's pending rows and advances as its clock does.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle

# Functions of this module run inside Python workers; ship them by value so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARLY_COUNT = 5
EARLY_DELAY = 10
LATE_COUNT = 2
LATE_DELAY = 20


@dataclass
class PaneState:
    end: float
    lateness: float
    second: int = 1  # clock units in a second
    pending: list = field(default_factory=list)
    first: float | None = None
    on_time_fired: bool = False
    closed: bool = False
    index: int = 0

    def _fire(self, timing: str, out: list) -> None:
        if self.pending:
            out.append((self.index, timing, self.pending))
            self.index += 1
        self.pending, self.first = [], None

    def next_timer(self) -> float | None:
        """The next clock value at which a pane may fire without new rows."""
        if self.closed:
            return None
        final = self.end + self.lateness
        if not self.on_time_fired:
            early = self.first + EARLY_DELAY * self.second if self.first is not None else None
            return min(early, self.end) if early is not None and early < self.end else self.end
        late = self.first + LATE_DELAY * self.second if self.first is not None and len(self.pending) >= LATE_COUNT else None
        return min(late, final) if late is not None else final

    def advance(self, clock: float, out: list) -> None:
        """Fire every timer due at or before ``clock``."""
        while not self.closed:
            t = self.next_timer()
            if t is None or t > clock:
                return
            if not self.on_time_fired and t < self.end:
                self._fire("EARLY", out)
            elif not self.on_time_fired:
                self._fire("ON_TIME", out)
                self.on_time_fired = True
            elif t < self.end + self.lateness:
                self._fire("LATE", out)
            else:
                self._fire("FINAL", out)
                self.closed = True

    def add(self, clock: float, row, out: list) -> bool:
        """Take one row arriving at ``clock``; False when it is too late and dropped."""
        self.advance(clock, out)
        if self.closed or clock >= self.end + self.lateness:
            return False
        if self.first is None:
            self.first = clock
        self.pending.append(row)
        if not self.on_time_fired and clock < self.end and len(self.pending) >= EARLY_COUNT:
            self._fire("EARLY", out)
        elif self.on_time_fired and len(self.pending) >= LATE_COUNT and clock >= self.first + LATE_DELAY * self.second:
            self._fire("LATE", out)
        return True
