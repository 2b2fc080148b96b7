"""Resources that Python workers cache across tasks. All can be rebuilt, so losing a worker only costs time."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tallyloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_VOCABULARY_BYTES = 64 * 2**20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver, checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return Path(path).read_bytes()


def broadcast_worker_resource(
    spark: SparkSession, factory: Callable[[Any], Any], payload: Any
) -> Callable[[], Any]:
    """Broadcast a bounded-size `payload` and return a getter that caches `factory(payload)` on each worker."""
    broadcast = spark.sparkContext.broadcast({"material": payload})

    def get_resource() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["material"])
        return cache["built"]

    return get_resource
