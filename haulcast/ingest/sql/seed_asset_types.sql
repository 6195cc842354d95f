SELECT *, false AS inserted FROM dim_asset_type
UNION ALL
SELECT *, true
FROM (
    SELECT unnest(['Tractor', 'Delivery Van', 'Yard Truck']) AS asset_type, 'Motorized-Road'
    UNION ALL SELECT 'Trailer', 'Non-Motorized'
    UNION ALL SELECT unnest(['Forklift', 'Conveyor/Sorter']), 'Material-Handling'
) ANTI JOIN dim_asset_type USING (asset_type)
