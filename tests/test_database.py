"""JDBC tests against Derby, which is bundled with Spark and runs embedded in its JVM."""

import uuid

import pytest

from smeltery.cli.settings import database_from_env
from smeltery.validation import JobError
from tests.support import rows

# All hosts and credentials in this file are dummy test values.


def build_shop_ddl(
    key_definition: str = "BIGINT PRIMARY KEY", with_foreign_keys: bool = False
) -> list[str]:
    customer_fk, product_fk = (
        ("REFERENCES customers", "REFERENCES products")
        if with_foreign_keys
        else ("", "")
    )
    return [
        f"CREATE TABLE customers (customer_id {key_definition}, first_name CLOB, last_name CLOB, email CLOB, country CLOB)",
        f"CREATE TABLE products (product_id {key_definition}, name CLOB, category CLOB, price DECIMAL(12,2))",
        f"""CREATE TABLE orders (order_id {key_definition}, customer_id BIGINT {customer_fk}, product_id BIGINT {product_fk},
            quantity INT, total_amount DECIMAL(12,2), status CLOB, order_date TIMESTAMP)""",
    ]


def test_trust_server_certificate_is_opt_in():
    env = {
        f"SMELTERY_DB_{name}": "1"
        for name in ("HOST", "PORT", "NAME", "USER", "PASSWORD")
    }
    assert database_from_env(env).url.endswith(
        "encrypt=true;trustServerCertificate=false"
    )
    trusted_db = database_from_env(
        env | {"SMELTERY_DB_TRUST_SERVER_CERTIFICATE": "True"}
    )
    assert trusted_db.url.endswith("encrypt=true;trustServerCertificate=true")
    with pytest.raises(JobError, match="SMELTERY_DB_ENCRYPT"):
        database_from_env(env | {"SMELTERY_DB_ENCRYPT": "yes"})
