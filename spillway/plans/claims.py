"""Claims on surfaces, so that at most one run of a surface reads and writes at a time.

A surface's claims are numbered files in a folder that all runs share.  Whoever creates the next number holds the
surface until the time written in it; file systems let only one run create a file.  A run renews its
claim right before it writes, which fails if another run has taken over since, and gives it back at its end by
a last file that is already over.  Expired claims need no clean-up.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import SparkSession


class SurfaceBusy(RuntimeError):
    """Another run holds a valid claim."""


class ClaimLost(RuntimeError):
    """Another run took over before this one wrote."""


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class Claims:
    """Claims kept under ``folder``; each lasts for ``minutes`` by ``clock``."""

    spark: SparkSession
    folder: str
    minutes: int = 60
    clock: Callable[[], dt.datetime] = utc_now

    def take(self, surface: str, run_id: str) -> Claim:
        """Claim a surface, or raise ``SurfaceBusy``."""
        now = self.clock()
        number, until = self._newest(surface)
        if (until is not None and now < until) or not self._create(surface, number + 1, run_id, now + dt.timedelta(minutes=self.minutes)):
            raise SurfaceBusy(f"another run holds {surface}")
        return Claim(self, surface, run_id, number + 1)

    def _path(self, surface: str, name: str = ""):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder.rstrip('/')}/{surface}/{name}".rstrip("/"))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _newest(self, surface: str) -> tuple[int, dt.datetime | None]:
        """Number and end of the newest claim; one that is still being written counts as valid."""
        files, folder = self._path(surface)
        if not files.exists(folder):
            return 0, None
        number = max((int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit()), default=0)
        if not number:
            return 0, None
        stream = files.open(self._path(surface, f"{number:09d}")[1])
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return number, dt.datetime.fromisoformat(json.loads(text)["until"]) if text else dt.datetime.max.replace(tzinfo=dt.timezone.utc)

    def _create(self, surface: str, number: int, run_id: str, until: dt.datetime) -> bool:
        """Create a claim's file; False if it exists."""
        text = json.dumps({"run_id": run_id, "until": until.isoformat()}).encode()
        files, path = self._path(surface, f"{number:09d}")
        files.mkdirs(path.getParent())
        if files.getUri().getScheme() == "file":  # Hadoop's local file system checks and creates in two steps
            try:
                with open(urlparse(path.toUri().toString()).path, "xb") as out:
                    out.write(text)
            except FileExistsError:
                return False
            return True
        try:
            out = files.create(path, False)
        except Exception:
            if files.exists(path):
                return False
            raise
        out.write(text)
        out.close()
        return True


@dataclass
class Claim:
    """A run's hold on a surface."""

    claims: Claims
    surface: str
    run_id: str
    number: int

    def renew(self) -> None:
        """Hold the surface for another full time from now, or raise ``ClaimLost``."""
        self._next(dt.timedelta(minutes=self.claims.minutes))

    def give_back(self) -> None:
        """Let the next run start at once; a claim that was lost stays with its new holder."""
        try:
            self._next(dt.timedelta(0))
        except ClaimLost:
            pass

    def _next(self, time: dt.timedelta) -> None:
        now = self.claims.clock()
        if self.claims._newest(self.surface)[0] != self.number or not self.claims._create(self.surface, self.number + 1, self.run_id, now + time):
            raise ClaimLost(f"another run took over {self.surface}")
        self.number += 1
