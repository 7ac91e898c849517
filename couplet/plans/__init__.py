"""Plans: the molecule presets composed from operators, one function per job."""
