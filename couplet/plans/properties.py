"""How atom and molecule properties relate to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couplet.operators.joins import skew_safe_left_join

PROPERTIES = ("charge_0", "charge_1", "shielding_0", "shielding_1", "energy")


def property_correlations(train: DataFrame, charges: DataFrame, shielding: DataFrame,
                          energy: DataFrame) -> DataFrame:
    """Per coupling type and property, the number of pairs with that property
    and its Pearson correlation with the target.

    Properties are the charge and mean shielding of both atoms and the energy
    of the molecule.  Repeated rows count once.  The correlation is null where
    fewer than two pairs have the property or either side never varies."""
    target = "scalar_coupling_constant"
    rows = train.where(F.col(target).isNotNull()).dropDuplicates(["id"])
    pairs = rows
    atom = ["molecule_name", "atom_index"]
    mean = ((F.col("xx") + F.col("yy") + F.col("zz")) / 3).alias("shielding")
    for table in (charges.select(*atom, F.col("mulliken_charge").alias("charge")),
                  shielding.select(*atom, mean)):
        table, name = table.dropDuplicates(atom), table.columns[-1]
        for end in (0, 1):
            right = table.withColumnsRenamed({"atom_index": f"atom_index_{end}",
                                              name: f"{name}_{end}"})
            rows = skew_safe_left_join(rows, right, ["molecule_name", f"atom_index_{end}"],
                                       key_source=pairs)
    energies = energy.select("molecule_name", F.col("potential_energy").alias("energy"))
    rows = skew_safe_left_join(rows, energies.dropDuplicates(["molecule_name"]),
                               ["molecule_name"], key_source=pairs)

    def measure(name: str):
        value, y = F.col(name), F.when(F.col(name).isNotNull(), F.col(target))
        varies = (F.min(value) < F.max(value)) & (F.min(y) < F.max(y))
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(value, y)))
        return F.struct(F.lit(name).alias("property"), F.count(value).alias("pairs"),
                        F.when(varies, r).alias("correlation"))
    per_type = rows.groupBy("type").agg(F.array(*map(measure, PROPERTIES)).alias("measures"))
    return per_type.select("type", F.inline("measures"))
