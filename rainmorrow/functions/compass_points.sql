-- The 16 compass points and their angles.
SELECT point, radians(22.5 * (place - 1)) AS angle
FROM unnest([
        'N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW',
        'NW', 'NNW'
    ]) WITH ORDINALITY AS points (point, place)
