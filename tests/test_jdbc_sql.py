"""Database set-up statements, checked as text (no database is started)."""

from stratalink.plans.presets import DELIVERY_SCHEMA
from stratalink.sinks import jdbc


def test_refresh_statements():
    types = jdbc.column_types(DELIVERY_SCHEMA)
    drop, create = jdbc.refresh_table_sql("delivery_bancos", types)
    assert drop == "DROP TABLE IF EXISTS `delivery_bancos`"
    assert create.startswith("CREATE TABLE `delivery_bancos` (")
    assert "`id` BIGINT NOT NULL AUTO_INCREMENT PRIMARY KEY" in create
    assert "`created_at` TIMESTAMP NOT NULL DEFAULT CURRENT_TIMESTAMP" in create
    assert "`cnpj` TEXT NULL" in create and "`geral` DOUBLE PRECISION NULL" in create and "`total_clientes` INTEGER NULL" in create
    assert create.count("NULL") >= len(types)


def test_quoting_and_text_tables():
    assert jdbc.quote_ident("a`b") == "`a``b`"
    assert jdbc.text_table_types(["x", "y"]) == {"x": "TEXT", "y": "TEXT"}
    assert "IF NOT EXISTS `bank`" in jdbc.create_database_sql("bank")
    assert jdbc.writer_options()["batchsize"] == "10000"
