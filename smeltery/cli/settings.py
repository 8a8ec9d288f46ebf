"""Connection settings from environment variables, so that secrets stay off the command line."""

from collections.abc import Mapping

from smeltery.session import ObjectStoreConfig
from smeltery.sources.database import Database
from smeltery.validation import JobError, require_settings

_ENV_PREFIX = "SMELTERY_"


def database_from_env(env: Mapping[str, str]) -> Database:
    """Configure JDBC from `SMELTERY_DB_URL` and `_DB_CLASS`, or SQL Server from `_DB_HOST`, `_DB_PORT`, `_DB_NAME`."""
    if _is_set(env, "DB_HOST"):
        return Database.sql_server(
            *_get_required(
                env, "DB_HOST", "DB_PORT", "DB_NAME", "DB_USER", "DB_PASSWORD"
            ),
            encrypt=_get_bool(env, "DB_ENCRYPT", True),
            trust_server_certificate=_get_bool(
                env, "DB_TRUST_SERVER_CERTIFICATE", False
            ),
        )
    settings = _get_required(env, "DB_URL", "DB_CLASS", "DB_USER", "DB_PASSWORD")
    return Database(*settings, schema=env.get(f"{_ENV_PREFIX}DB_SCHEMA"))


def object_store_from_env(env: Mapping[str, str]) -> ObjectStoreConfig | None:
    """Return the object store config for `SMELTERY_S3_ENDPOINT`, or None to use the cluster's Hadoop settings."""
    if not _is_set(env, "S3_ENDPOINT"):
        return None
    return ObjectStoreConfig(
        *_get_required(env, "S3_ENDPOINT", "S3_ACCESS_KEY", "S3_SECRET_KEY")
    )


def _is_set(env: Mapping[str, str], name: str) -> bool:
    return bool(env.get(_ENV_PREFIX + name, "").strip())


def _get_bool(env: Mapping[str, str], name: str, default: bool) -> bool:
    value = env.get(_ENV_PREFIX + name, "").strip().lower()
    if value not in ("", "true", "false"):
        raise JobError(f"{_ENV_PREFIX}{name} must be true or false")
    return value == "true" if value else default


def _get_required(env: Mapping[str, str], *names: str) -> list[str]:
    values = {_ENV_PREFIX + name: env.get(_ENV_PREFIX + name, "") for name in names}
    require_settings(**values)
    return list(values.values())
