"""Run Spark tests in a thread pool, since running small jobs serially leaves most cores idle.

Each test still reports its own result. Pass ``--one-at-a-time`` to debug without threads.
"""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_SESSION_FIXTURES = {"spark", "crowded_spark", "either_spark"}
_MAIN_THREAD_FIXTURES = {"capsys", "request"}


def start_tests(
    request: pytest.FixtureRequest, pool: ThreadPoolExecutor, early: bool
) -> None:
    """Submit selected Spark tests to the pool and make each test wait on its own future.

    Select tests from the requesting module or, if ``early`` is true, all tests in its directory
    that use no fixture from their own module.
    """
    for test in request.session.items:
        param_names = set(inspect.signature(test.obj).parameters)
        if early:
            is_selected = (
                test.path.parent == request.path.parent
                and param_names.isdisjoint(vars(test.module))
            )
        else:
            is_selected = test.module is request.module
        if (
            is_selected
            and param_names & _SESSION_FIXTURES
            and not param_names & _MAIN_THREAD_FIXTURES
        ):
            kwargs = {
                name: _resolve_argument(request, test, name) for name in param_names
            }
            test.obj = _make_result_waiter(pool.submit(test.obj, **kwargs))


def _resolve_argument(
    request: pytest.FixtureRequest, test: pytest.Function, name: str
) -> object:
    parameters = test.callspec.params if hasattr(test, "callspec") else {}
    if name == "tmp_path":
        return request.getfixturevalue("tmp_path_factory").mktemp("test")
    if name == "either_spark":
        return request.getfixturevalue(parameters[name])
    return parameters[name] if name in parameters else request.getfixturevalue(name)


def _make_result_waiter(future: Future) -> Callable[..., None]:
    return lambda **fixtures: future.result()
