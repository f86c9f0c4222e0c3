"""The shared checkpoint folder stays the same for a whole session."""

from __future__ import annotations

import pytest

from invoflow.session import checkpoint_dir


def test_repeated_calls_return_one_folder(spark):
    assert len({checkpoint_dir(spark) for _ in range(200)}) == 1


def test_client_session_without_the_setting_is_told_what_to_set():
    class Settings:
        def get(self, key, default=None):
            return default

    class ClientSession:
        conf = Settings()

        @property
        def sparkContext(self):
            raise RuntimeError("not available in a client session")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(ClientSession())
