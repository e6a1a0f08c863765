"""DataFrame transformations for any numeric predictor and response.

Operators share these schema conventions:

* *observations* have a unique ``id`` and finite ``x`` and ``y``;
* *cells* aggregate the ``n`` observations at one ``x`` into their mean ``y`` and their sum of
  squared deviations ``ss``;
* *points* are any rows with an ``x`` to predict at; predictions go in the ``fitted`` column.

``by`` lists the grouping columns, which may have any name (see ``keys``). Groups are processed
independently, and null is a valid group key. Repetitions, folds and candidate models are also
grouping columns, so adding more does not increase the number of Spark jobs. Lower-level helpers
take ``keys`` instead, and rely on the caller to prevent column name collisions.
"""
