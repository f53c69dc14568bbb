"""Batch completion of prompts with a user-supplied language model.

The model is any picklable callable `model(prompt: str) -> str`. Prompts are
deduplicated, spread over `concurrency` tasks and answered on the executors
through `mapInPandas`; any exception (or a non-string reply) gives null.

Paid calls must not repeat when Spark re-runs a task, runs two copies of it, or
a job is repeated. With a `ledger` folder on shared storage, a task claims a
prompt before it calls. Any other task waits for that reply for as long as a
call may take, and goes without if none comes, so a prompt is asked at most once
per ledger. On a mounted folder the claim is a file that only one task can
create. Object stores have no such file here: each task writes a claim of its own
and calls only if it sees no other, so if two claim at the same moment, neither
calls. The replies are then
written once and read back, so downstream actions never call the model.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicelens.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: How long to wait for another task's call where calls have no timeout.
LONGEST_WAIT_S = 60.0
REPLY_SCHEMA = "prompt_id string, prompt string, reply string"


def _ledger_call(model: Callable[[str], str], ledger: str | None, timeout_s: float | None):
    def call(prompt: str) -> str | None:
        try:
            out = model(prompt)
        except Exception:
            return None
        return out if isinstance(out, str) else None

    def ask(prompt: str) -> str | None:
        if timeout_s is None:
            return call(prompt)
        # A call that outlives the timeout counts as failed; its thread is left to finish on its own.
        box: list = []
        worker = threading.Thread(target=lambda: box.append(call(prompt)), daemon=True)
        worker.start()
        worker.join(timeout_s)
        return box[0] if box else None

    if ledger is None:
        return ask

    import pyarrow.fs as pafs

    fs, root = _file_system(ledger)

    def stored(folder: str) -> tuple[bool, str | None]:
        if fs.get_file_info(f"{folder}/reply").type == pafs.FileType.NotFound:
            return False, None
        with fs.open_input_stream(f"{folder}/reply") as f:
            return True, json.loads(f.read().decode("utf-8"))["reply"]

    def claimed(folder: str, mine: str) -> bool:
        if isinstance(fs, pafs.LocalFileSystem):
            try:
                os.close(os.open(f"{folder}/claim", os.O_CREAT | os.O_EXCL))
            except FileExistsError:
                return False
            return True
        with fs.open_output_stream(f"{folder}/claim-{mine}") as f:
            f.write(b"1")
        return sum(i.base_name.startswith("claim-") for i in fs.get_file_info(pafs.FileSelector(folder))) == 1

    def once(prompt: str) -> str | None:
        folder = f"{root}/{hashlib.sha256(prompt.encode('utf-8')).hexdigest()}"
        done, reply = stored(folder)
        if done:
            return reply
        fs.create_dir(folder, recursive=True)
        mine = uuid.uuid4().hex
        if not claimed(folder, mine):
            until = time.monotonic() + (timeout_s or LONGEST_WAIT_S)
            while not done and time.monotonic() < until:
                time.sleep(0.2)
                done, reply = stored(folder)
            return reply
        reply = ask(prompt)
        with fs.open_output_stream(f"{folder}/draft-{mine}") as f:
            f.write(json.dumps({"reply": reply}).encode("utf-8"))
        fs.move(f"{folder}/draft-{mine}", f"{folder}/reply")
        return reply

    return once


def _file_system(folder: str):
    """pyarrow's file system and path for a folder as Hadoop names it (s3a://, s3n:// and file: included)."""
    import pyarrow.fs as pafs

    uri = re.sub(r"^s3[an]://", "s3://", folder)
    if "://" in uri and not uri.startswith("file:"):
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)


def complete_prompts(
    prompts: DataFrame,
    model: Callable[[str], str],
    prompt_col: str = "prompt",
    concurrency: int = 8,
    ledger: str | None = None,
    replies_path: str | None = None,
    timeout_s: float | None = 60.0,
    calls_per_task: int = 1,
) -> DataFrame:
    """`prompts` plus a `reply` column (null on failure or timeout), one model call per distinct prompt.

    `concurrency` tasks answer prompts, each making up to `calls_per_task` calls at once.
    """
    distinct = prompts.select(F.col(prompt_col).alias("prompt")).where(F.col("prompt").isNotNull()).distinct()
    distinct = distinct.select(F.sha2("prompt", 256).alias("prompt_id"), "prompt")

    def answer(batches):
        ask = _ledger_call(model, ledger, timeout_s)
        with ThreadPoolExecutor(max_workers=max(1, calls_per_task)) as pool:
            for pdf in batches:
                replies = list(pool.map(ask, pdf["prompt"]))
                yield pd.DataFrame({"prompt_id": pdf["prompt_id"], "prompt": pdf["prompt"], "reply": replies})

    replies = distinct.repartition(concurrency, "prompt_id").mapInPandas(answer, REPLY_SCHEMA)
    if replies_path is not None:
        replies.write.parquet(replies_path)
        replies = prompts.sparkSession.read.parquet(replies_path)
    return prompts.join(replies.select(F.col("prompt").alias(prompt_col), "reply"), prompt_col, "left")
