"""Test that helpers are pickled by value, so executors do not need the package installed."""

import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle

EXECUTOR_MODULES = (
    *(
        "automaton",
        "binary_codes",
        "bit_planes",
        "crowds",
        "direction_bands",
        "factorization",
    ),
    *("memory", "minhash", "radix_tree", "text"),
)


def test_helpers_unpickle_without_package_installed():
    modules = [import_module(f"barwright.llm.{name}") for name in EXECUTOR_MODULES]
    helpers = [
        value
        for module in modules
        for value in vars(module).values()
        if getattr(value, "__module__", None) == module.__name__
    ]
    script = "import pickle, sys; sys.modules['barwright'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(helpers), check=True
    )
