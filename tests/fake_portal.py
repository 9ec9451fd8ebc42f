"""In-memory fake portal that simulates concurrent updates, rate limiting and a page size limit."""

import json
from dataclasses import dataclass
from datetime import datetime

from afterimage.sources.portal import PortalUnavailableError, RecordFilter

OLD = datetime(2020, 1, 1)
RECENT = datetime(2024, 6, 22)
RESTAMPED = datetime(2024, 6, 30, 21)
MAX_PAGE_SIZE = 7


@dataclass
class FakePortal:
    """On each request, deletes one row whose id ends in 0 and advances `updated_on` for one whose id ends in 1."""

    rows: int
    fail_every: int = 3
    requests: int = 0

    def count(self, record_filter: RecordFilter) -> int:
        return len(self._selected(record_filter))

    def page(
        self, record_filter: RecordFilter, limit: int, offset: int = 0
    ) -> list[tuple[str, str]]:
        return self._selected(record_filter)[
            offset : offset + min(limit, MAX_PAGE_SIZE)
        ]

    def _selected(self, record_filter: RecordFilter) -> list[tuple[str, str]]:
        self.requests += 1
        if self.requests % self.fail_every == 0:
            raise PortalUnavailableError("status 429", retry_after=0.003)
        timestamps = {
            f"row-{row_index:04}": self._stamp(row_index)
            for row_index in range(self.rows)
        }
        return [
            (
                row_id,
                json.dumps(
                    {
                        "id": row_id[4:],
                        "updated_on": updated_on.isoformat(timespec="milliseconds"),
                    }
                ),
            )
            for row_id, updated_on in timestamps.items()
            if updated_on
            and updated_on >= record_filter.since
            and (record_filter.after or "") < row_id <= (record_filter.through or "z")
        ]

    def _stamp(self, row_index: int) -> datetime | None:
        if row_index % 10 < 2 and row_index // 10 < self.requests:
            return RESTAMPED if row_index % 10 else None
        return OLD if row_index % 10 == 9 else RECENT
