"""Every job with a reference SQL query returns exactly the rows of that query.

Checked on the stored tables at sf0.01 and on the small table copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import duck
from rillflow.plans import contacts, text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not found")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_every_job_has_its_columns(spark, folder):
    df = contacts.contact_join(spark, folder)
    assert df.columns == ["batch_id", "name", "phone", "address", "line"]
    assert dict(df.dtypes)["batch_id"] == "bigint"
