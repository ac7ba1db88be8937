"""recordflow: Spark-native customer-record cleansing, quality gates, feature
preparation, random-forest training and run/model-registry analytics.

Every operator is a plain ``Column -> Column`` or ``DataFrame -> DataFrame``
function built from Spark SQL built-ins, so Catalyst plans, prunes and
distributes the work. Jobs in :mod:`recordflow.plans` compose the operators;
:mod:`recordflow.streaming` runs the same logic incrementally.
"""

__version__ = "0.1.0"
