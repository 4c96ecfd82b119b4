"""The client report and the staged refresh pipeline that produces it."""
