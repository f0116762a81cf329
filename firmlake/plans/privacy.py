"""Publish partner data with tokenized names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.models import staging
from firmlake.operators.joins import lookup_join
from firmlake.storage.scratch import Scratch
from firmlake.storage.table import Table
from firmlake.storage.warehouse import RESTRICTED, SERVING, Warehouse

_PLAINTEXT_COLUMNS = (*staging.PARTNERS.key, "cod_tipo_socio", "data_entrada_sociedade")


def get_token_vault(warehouse: Warehouse) -> Table:
    """Return the token-to-name mapping table. Access to its layer's folder must be restricted."""
    return warehouse.table(RESTRICTED, "partner_names")


def export_partners(warehouse: Warehouse, partners: DataFrame) -> Table:
    """Export the staged partners for analysts, replacing each name with a token.

    Hashing the name would allow a dictionary attack, so tokens are derived from data analysts can
    already see: the smallest row key with that name and the number of the export it first appears
    in. Tokens remain stable across later exports.
    """
    vault = get_token_vault(warehouse)
    export_number = vault.notes.get("exports", 0) + 1
    min_key_sql = f"to_json(min(struct({', '.join(staging.PARTNERS.key)})))"
    token_expr = F.expr(
        f"sha2(concat({export_number}, {min_key_sql}), 256) AS name_token"
    )
    with Scratch(warehouse.spark) as scratch:
        plaintext_df = scratch.store(partners.select(*_PLAINTEXT_COLUMNS, "nome_socio"))
        tokens_df = (
            plaintext_df.filter("nome_socio IS NOT NULL")
            .groupBy("nome_socio")
            .agg(token_expr)
        )
        if vault.exists:
            tokens_df = tokens_df.join(vault.read(), "nome_socio", "left_anti")
        vault.append(tokens_df, notes={"exports": export_number})

        tokenized_df = lookup_join(
            plaintext_df, vault.read(), ["nome_socio"], "left"
        ).drop("nome_socio")
        return warehouse.table(SERVING, "restricted_partner_export").replace(
            tokenized_df
        )
