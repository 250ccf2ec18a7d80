import re
from pathlib import Path

import pyarrow as pa
import pytest

from barwright.llm.memory import release_memory

PROC_STATUS_PATH = Path("/proc/self/status")


def get_resident_memory_mb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", PROC_STATUS_PATH.read_text())[1]) // 1024


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="needs Linux's account of a process's memory"
)
def test_releases_fragmented_heap_memory_to_os():
    pool_backend = pa.default_memory_pool().backend_name
    buffers = [b"x" * size for size in [60_000] * 2000]
    buffers = buffers[::50]
    rss_before_mb = get_resident_memory_mb()
    release_memory()
    assert get_resident_memory_mb() < rss_before_mb - 80 and len(buffers) == 40
    assert pa.default_memory_pool().backend_name == pool_backend
