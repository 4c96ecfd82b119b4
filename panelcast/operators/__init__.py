"""DataFrame-to-DataFrame transformations, independent of input and output paths.

Some operators trigger Spark jobs eagerly: those that reuse an intermediate result materialize it
in a scratch table, and a few collect a small summary to the driver to plan their next step.
"""
