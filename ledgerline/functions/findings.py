"""Finding labels and messages of the reconciliation report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finding types and the sentence that follows "Registro ID <id> " for each.
MISSING_REMOTE = "AUSENTE_GCP"
MISSING_LOCAL = "AUSENTE_LOCAL"
DIVERGENT = "DIVERGENCIA_VALORES"
MESSAGES = {
    MISSING_REMOTE: "existe no local mas não foi encontrado no GCP",
    MISSING_LOCAL: "existe no GCP mas não foi encontrado no local",
    DIVERGENT: "possui valores divergentes entre local e GCP",
}


def finding_message(kind: Column, key: Column) -> Column:
    """``Registro ID <key> <sentence for kind>``."""
    sentence = F.when(kind == MISSING_REMOTE, F.lit(MESSAGES[MISSING_REMOTE])) \
        .when(kind == MISSING_LOCAL, F.lit(MESSAGES[MISSING_LOCAL])) \
        .otherwise(F.lit(MESSAGES[DIVERGENT]))
    return F.concat(F.lit("Registro ID "), key.cast("string"), F.lit(" "), sentence)
