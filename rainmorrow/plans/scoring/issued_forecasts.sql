-- Each distinct request's forecast under the current model.
SELECT * FROM $request_forecasts WHERE model_version = 'v2'
