"""Deliveries in their own formats load into the same bronze tables as the raw rows they were written from."""

import pandas as pd
import pytest

from strata.operators.acceptance import file_verdicts
from strata.specs import MEMBERS
from strata.testing import diff


# Made-up deliveries as a sender leaves them: plain files, some next to each other, some in a folder for their table.
PLAIN = {
    "associado.csv": "id,nome,sobrenome,idade,email\r\n1,ana,silva,30,ana@example.com\r\n",
    "associado_2024 é+%1.csv": "id,nome,sobrenome,idade,email\r\n2,eli,,,eli@example.org\r\n",
    "conta/conta.xml": "<rows><row><id>10</id><tipo>corrente</tipo><data_criacao>2020-01-01 10:00:00</data_criacao>"
                       "<id_associado>1</id_associado></row></rows>",
    "cartao.json": '[{"id": 100, "num_cartao": 9900000000000001, "nom_impresso": "ana", "id_conta": 10, "id_associado": 1,\n'
                   ' "data_criacao": "2021-01-01T09:00:00"}]',
}


def test_a_row_without_a_file_name_is_an_error(spark):
    rows = spark.createDataFrame([(1, None, None, None, None, None)], MEMBERS.raw_schema())
    with pytest.raises(Exception, match="no delivery file name"):
        file_verdicts(rows, MEMBERS).collect()
