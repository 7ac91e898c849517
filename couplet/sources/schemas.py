"""Declared schemas of the eight source tables and the columns each promises
to fill.  Readers bind columns by name and type; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_D, _I, _L, _S = DoubleType(), IntegerType(), LongType(), StringType()

PAIR_KEYS = ("molecule_name", "atom_index_0", "atom_index_1", "type")

TRAIN = _schema(("id", _L), ("molecule_name", _S), ("atom_index_0", _I),
                ("atom_index_1", _I), ("type", _S), ("scalar_coupling_constant", _D))
TEST = _schema(("id", _L), ("molecule_name", _S), ("atom_index_0", _I),
               ("atom_index_1", _I), ("type", _S))
STRUCTURES = _schema(("molecule_name", _S), ("atom_index", _I), ("atom", _S),
                     ("x", _D), ("y", _D), ("z", _D))
CONTRIBUTIONS = _schema(("molecule_name", _S), ("atom_index_0", _I), ("atom_index_1", _I),
                        ("type", _S), ("fc", _D), ("sd", _D), ("pso", _D), ("dso", _D))
SAMPLE_SUBMISSION = _schema(("id", _L), ("scalar_coupling_constant", _D))
MULLIKEN_CHARGES = _schema(("molecule_name", _S), ("atom_index", _I), ("mulliken_charge", _D))
MAGNETIC_SHIELDING_TENSORS = _schema(
    ("molecule_name", _S), ("atom_index", _I),
    *[(c, _D) for c in ("xx", "yx", "zx", "xy", "yy", "zy", "xz", "yz", "zz")])
POTENTIAL_ENERGY = _schema(("molecule_name", _S), ("potential_energy", _D))

# Table name -> declared schema.  The file of a table is "<name>.parquet"
# (or "<name>.csv" for the text form).
SCHEMAS: dict[str, StructType] = {
    "train": TRAIN,
    "test": TEST,
    "structures": STRUCTURES,
    "scalar_coupling_contributions": CONTRIBUTIONS,
    "sample_submission": SAMPLE_SUBMISSION,
    "mulliken_charges": MULLIKEN_CHARGES,
    "magnetic_shielding_tensors": MAGNETIC_SHIELDING_TENSORS,
    "potential_energy": POTENTIAL_ENERGY,
}

# Columns each table promises never to leave null; ingest rejects rows
# that break the promise.
REQUIRED: dict[str, tuple[str, ...]] = {
    "train": ("id", "molecule_name", "atom_index_0", "atom_index_1", "type"),
    "test": ("id", "molecule_name", "atom_index_0", "atom_index_1", "type"),
    "structures": ("molecule_name", "atom_index"),
    "scalar_coupling_contributions": ("molecule_name", "atom_index_0", "atom_index_1",
                                      "type", "fc", "sd", "pso", "dso"),
    "sample_submission": ("id", "scalar_coupling_constant"),
    "mulliken_charges": ("molecule_name", "atom_index"),
    "magnetic_shielding_tensors": ("molecule_name", "atom_index", "xx", "yx", "zx",
                                   "xy", "yy", "zy", "xz", "yz", "zz"),
    "potential_energy": ("molecule_name", "potential_energy"),
}
