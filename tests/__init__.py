"""Tests for panelcast."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
