"""Small test tables, row comparison helpers and brute-force reference implementations of the queries."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
