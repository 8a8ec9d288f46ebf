"""Reports that supplement the three marts. Inputs have one row per primary key, as in Silver or the source."""
