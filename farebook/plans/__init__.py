"""The persisted bronze, silver, gold and control layers, and the stages that maintain them."""
