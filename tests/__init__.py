"""Tests for the retail data platform."""

import pytest

pytest.register_assert_rewrite("tests.support")
