"""A trampoline for traversing deeply nested values without hitting Python's recursion limit."""

from __future__ import annotations

import sys
from collections.abc import Generator
from typing import Any

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A recursive function written as a generator: it yields each recursive call and receives the result via send().
Trampoline = Generator[Any, Any, Any]


def run_trampoline(generator: Trampoline) -> Any:
    """Run a recursive generator on an explicit stack and return its result."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result
