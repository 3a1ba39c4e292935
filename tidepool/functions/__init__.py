"""Column functions and small per-value helpers used by the operators.

The helpers run inside Arrow-batched UDFs.  They are registered to travel with
those UDFs by value, so executors need no installed copy of this package.
"""

from pyspark import cloudpickle

from tidepool.functions import avro, murmur2

for _module in (avro, murmur2):
    cloudpickle.register_pickle_by_value(_module)
