SELECT
    time_dimension,
    unnest(['downloads', 'registrations', 'first_trip', 'multiple_trips']) AS stage,
    unnest([downloads, registrations, first_trip, multiple_trips]) AS users
FROM conversion_funnel
