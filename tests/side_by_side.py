"""Pytest plugin that runs tests concurrently when their only fixtures are Spark sessions.

These tests mostly wait on a sequence of small Spark jobs, so each uses only a fraction of a core.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

SESSION_FIXTURES = {"spark", "as_if_large", "cluster"}
_FUTURE_KEY = pytest.StashKey[Future]()


def _get_params(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _is_independent(item):
    fixtures = set(item.fixturenames) - _get_params(item).keys()
    return (
        bool(fixtures)
        and fixtures <= SESSION_FIXTURES
        and not hasattr(item.function, "hypothesis")
    )


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Order independent tests first, so they finish before any test patches the library or records Spark activity."""
    items.sort(key=lambda item: not _is_independent(item))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if not _is_independent(pyfuncitem):
        return None
    if _FUTURE_KEY not in pyfuncitem.stash:
        _submit_independent_tests(pyfuncitem)
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


def _submit_independent_tests(first):
    """Submit all independent tests to a thread pool, each with its own clones of the sessions it requests."""

    def clone_session(name):
        shared_session = first._request.getfixturevalue(name)
        return SparkSession(
            shared_session.sparkContext, shared_session._jsparkSession.cloneSession()
        )

    pool = ThreadPoolExecutor(6)
    first.config.add_cleanup(lambda: pool.shutdown(cancel_futures=True))
    for item in filter(_is_independent, first.session.items):
        requested_fixtures = (
            inspect.signature(item.function).parameters.keys() & SESSION_FIXTURES
        )
        item.stash[_FUTURE_KEY] = pool.submit(
            item.function,
            **_get_params(item),
            **{name: clone_session(name) for name in requested_fixtures}
        )
