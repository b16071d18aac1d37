"""Scripted web services that answer inside the process that asks them. Their addresses and contents are made up."""

import io
import json
import re
import sys
from collections.abc import Container
from dataclasses import dataclass, field
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

from pyspark import TaskContext, cloudpickle

from tablework.sources.downloads import Client

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGED_URL = "https://data.example/records?offset={offset}&limit={limit}"
FILE_URL = "https://data.example/rows.csv"


def make_client(service, **options):
    return Client(opener=service, pause_secs=0, **options)


def _log_request(log, *values):
    """Record a request, with the task that made it or 'none'."""
    if log:
        with log.open("a") as file:
            file.write(
                json.dumps(
                    [
                        task.taskAttemptId() if (task := TaskContext.get()) else "none",
                        *values,
                    ]
                )
                + "\n"
            )


def read_task_requests(log):
    requests = map(json.loads, log.read_text().splitlines()) if log.exists() else []
    return [request for request in requests if request[0] != "none"]


@dataclass
class PagedService:
    """Serves ``{"n": position}``. A request fails at an ``unreachable`` position or over a ``poisoned`` one."""

    size: int
    most: int = 10**9
    unreachable: Container[int] = ()
    poisoned: tuple[int, ...] = ()
    first_answers: dict[int, str] = field(default_factory=dict)
    log: Path | None = None

    def __call__(self, url, timeout):
        offset, *limit = map(int, re.findall(r"=(\d+)", url))
        _log_request(self.log, offset)
        served = range(offset, min(offset + min([*limit, self.most]), self.size))
        if offset in self.unreachable or any(
            position in served for position in self.poisoned
        ):
            raise HTTPError(url, 503, "", None, None)
        served = range(
            offset, next((n for n in served if n in self.unreachable), served.stop)
        )
        body = self.first_answers.pop(offset, None) or json.dumps(
            [{"n": n} for n in served]
        )
        return addinfourl(io.BytesIO(body.encode()), {}, url, 200)


@dataclass
class FileService:
    """Serves ranges of ``content``, at ``most`` so many bytes of each, and never the bytes from a ``broken`` one on."""

    content: bytes
    validators: dict[str, str] = field(default_factory=lambda: {"ETag": '"1"'})
    has_ranges: bool = True
    broken: tuple[int, ...] = ()
    most: int = 10**9
    log: Path | None = None

    def __call__(self, asked, timeout):
        headers = getattr(asked, "headers", {})
        size = len(self.content)
        is_partial = (
            self.has_ranges
            and headers
            and headers.get("If-range") in (None, *self.validators.values())
        )
        first, last = (
            map(int, re.findall(r"\d+", headers["Range"]))
            if is_partial
            else (0, size - 1)
        )
        if is_partial and first >= size:
            raise HTTPError(FILE_URL, 416, "", None, None)
        stop = min(last + 1, size)
        sent = self.content[
            first : min(
                stop, first + self.most, *(n for n in self.broken if n >= first)
            )
        ]
        if "If-range" in headers:
            _log_request(self.log, first, len(sent))
        stated = {**self.validators, "Content-Length": stop - first}
        stated |= (
            {"Content-Range": f"bytes {first}-{stop - 1}/{size}"} if is_partial else {}
        )
        return addinfourl(
            io.BytesIO(sent), stated, FILE_URL, 206 if is_partial else 200
        )
