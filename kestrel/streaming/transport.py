"""Delivery of answer lines to clients.

A transport receives the lines of one micro-batch.  ``FolderTransport``
stores them as text under the batch id (replays overwrite); ``SocketTransport``
sends each partition's lines over one TCP connection from the executors.
"""

from __future__ import annotations

import socket

from pyspark.sql import DataFrame

from kestrel.shipping import ship_by_value

ship_by_value(__name__)


class FolderTransport:
    def __init__(self, folder: str):
        self.folder = folder

    def send(self, lines: DataFrame, batch_id: int) -> None:
        lines.select("line").write.mode("overwrite").text(f"{self.folder}/batch_id={batch_id}")


class SocketTransport:
    """Newline-delimited lines to ``host:port``; connection errors propagate."""

    def __init__(self, host: str, port: int, timeout: float = 10.0):
        self.host, self.port, self.timeout = host, port, timeout

    def send(self, lines: DataFrame, batch_id: int) -> None:
        host, port, timeout = self.host, self.port, self.timeout

        def push(rows):
            payload = "".join(f"{row['line']}\n" for row in rows).encode()
            if payload:
                with socket.create_connection((host, port), timeout=timeout) as conn:
                    conn.sendall(payload)

        lines.select("line").foreachPartition(push)
