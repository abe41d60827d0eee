"""The airline operations pipeline and its reports, built from the operators."""
