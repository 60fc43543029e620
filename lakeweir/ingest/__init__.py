"""Full loads of source tables into the bronze layer, and the source metadata used to plan them."""
