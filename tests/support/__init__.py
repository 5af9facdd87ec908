"""Shared test utilities: synthetic tables and row comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
