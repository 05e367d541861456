-- Role, decision and feature group of every payments column.
SELECT * FROM (VALUES
    ('row_id', 'identity', 'keep', NULL), ('step', 'simulation index', 'exclude', NULL),
    ('type', 'feature', 'keep', 'categorical'), ('amount', 'feature', 'keep', 'numeric'),
    ('category', 'feature', 'keep', 'categorical'), ('nameOrig', 'identifier', 'exclude', NULL),
    ('nameDest', 'identifier', 'exclude', NULL), ('oldbalanceOrg', 'feature', 'keep', 'numeric'),
    ('newbalanceOrig', 'feature', 'keep', 'numeric'), ('isFraud', 'leakage', 'exclude', NULL),
    ('isMoneyLaundering', 'target', 'keep', NULL), ('laundering_typology', 'leakage', 'exclude', NULL),
    ('metadata', 'leakage', 'exclude', NULL), ('fraud_probability', 'leakage', 'exclude', NULL),
    ('hour', 'feature', 'keep', 'numeric'), ('day_of_week', 'feature', 'keep', 'numeric'),
    ('day_of_month', 'feature', 'keep', 'numeric'), ('month', 'feature', 'keep', 'numeric')
) v(column_name, role, decision, feature_group)
