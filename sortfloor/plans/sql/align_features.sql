-- Failing-die measurements in the column order of their resolved model's feature header.
WITH f AS (
SELECT lot, wafer, substring(producttype, 1, 11) AS product_type, testprgrev, measstep AS insertion, x, y,
       sbin AS sbin_run1,
       coalesce(CASE WHEN regexp_full_match(idd_static, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(idd_static AS DOUBLE)) THEN TRY_CAST(idd_static AS DOUBLE) END, 0) AS idd_static,
       coalesce(CASE WHEN regexp_full_match(iddq_delta, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(iddq_delta AS DOUBLE)) THEN TRY_CAST(iddq_delta AS DOUBLE) END, 0) AS iddq_delta,
       coalesce(CASE WHEN regexp_full_match(idd_dyn, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(idd_dyn AS DOUBLE)) THEN TRY_CAST(idd_dyn AS DOUBLE) END, 0) AS idd_dyn,
       coalesce(CASE WHEN regexp_full_match(vth_n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vth_n AS DOUBLE)) THEN TRY_CAST(vth_n AS DOUBLE) END, 0) AS vth_n,
       coalesce(CASE WHEN regexp_full_match(vth_p, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vth_p AS DOUBLE)) THEN TRY_CAST(vth_p AS DOUBLE) END, 0) AS vth_p,
       coalesce(CASE WHEN regexp_full_match(leak_io, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(leak_io AS DOUBLE)) THEN TRY_CAST(leak_io AS DOUBLE) END, 0) AS leak_io,
       coalesce(CASE WHEN regexp_full_match(leak_gate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(leak_gate AS DOUBLE)) THEN TRY_CAST(leak_gate AS DOUBLE) END, 0) AS leak_gate,
       coalesce(CASE WHEN regexp_full_match(ro_freq, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(ro_freq AS DOUBLE)) THEN TRY_CAST(ro_freq AS DOUBLE) END, 0) AS ro_freq,
       coalesce(CASE WHEN regexp_full_match(ro_freq_hv, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(ro_freq_hv AS DOUBLE)) THEN TRY_CAST(ro_freq_hv AS DOUBLE) END, 0) AS ro_freq_hv,
       coalesce(CASE WHEN regexp_full_match(vmin, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vmin AS DOUBLE)) THEN TRY_CAST(vmin AS DOUBLE) END, 0) AS vmin,
       coalesce(CASE WHEN regexp_full_match(vmax_fail, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vmax_fail AS DOUBLE)) THEN TRY_CAST(vmax_fail AS DOUBLE) END, 0) AS vmax_fail,
       coalesce(CASE WHEN regexp_full_match(tdiode, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(tdiode AS DOUBLE)) THEN TRY_CAST(tdiode AS DOUBLE) END, 0) AS tdiode,
       coalesce(CASE WHEN regexp_full_match(vref_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(vref_trim AS DOUBLE)) THEN TRY_CAST(vref_trim AS DOUBLE) END, 0) AS vref_trim,
       coalesce(CASE WHEN regexp_full_match(bg_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bg_trim AS DOUBLE)) THEN TRY_CAST(bg_trim AS DOUBLE) END, 0) AS bg_trim,
       coalesce(CASE WHEN regexp_full_match(osc_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(osc_trim AS DOUBLE)) THEN TRY_CAST(osc_trim AS DOUBLE) END, 0) AS osc_trim,
       coalesce(CASE WHEN regexp_full_match(res_poly, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(res_poly AS DOUBLE)) THEN TRY_CAST(res_poly AS DOUBLE) END, 0) AS res_poly,
       coalesce(CASE WHEN regexp_full_match(res_metal, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(res_metal AS DOUBLE)) THEN TRY_CAST(res_metal AS DOUBLE) END, 0) AS res_metal,
       coalesce(CASE WHEN regexp_full_match(cap_mim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(cap_mim AS DOUBLE)) THEN TRY_CAST(cap_mim AS DOUBLE) END, 0) AS cap_mim,
       coalesce(CASE WHEN regexp_full_match(ioh_drive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(ioh_drive AS DOUBLE)) THEN TRY_CAST(ioh_drive AS DOUBLE) END, 0) AS ioh_drive,
       coalesce(CASE WHEN regexp_full_match(iol_drive, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(iol_drive AS DOUBLE)) THEN TRY_CAST(iol_drive AS DOUBLE) END, 0) AS iol_drive,
       coalesce(CASE WHEN regexp_full_match(pll_lock_us, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(pll_lock_us AS DOUBLE)) THEN TRY_CAST(pll_lock_us AS DOUBLE) END, 0) AS pll_lock_us,
       coalesce(CASE WHEN regexp_full_match(adc_inl, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(adc_inl AS DOUBLE)) THEN TRY_CAST(adc_inl AS DOUBLE) END, 0) AS adc_inl,
       coalesce(CASE WHEN regexp_full_match(adc_dnl, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(adc_dnl AS DOUBLE)) THEN TRY_CAST(adc_dnl AS DOUBLE) END, 0) AS adc_dnl,
       coalesce(CASE WHEN regexp_full_match(sram_vmin, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(sram_vmin AS DOUBLE)) THEN TRY_CAST(sram_vmin AS DOUBLE) END, 0) AS sram_vmin
FROM die_export WHERE sbin IS NOT NULL AND sbin <> 0
), p AS (
  SELECT DISTINCT product_type, testprgrev FROM f
), k AS (
  SELECT *, product_type || '_' || replace(testprgrev, '.', '') AS key FROM p
), fb AS (
  SELECT split_part(typ, '_', 1) || '_' || split_part(typ, '_', 2) AS fkey FROM model_registry
  WHERE NOT starts_with(typ, 'PR') ORDER BY datetime DESC, typ ASC LIMIT 1
), r AS (
  SELECT product_type, testprgrev,
         CASE WHEN EXISTS (SELECT 1 FROM model_registry m WHERE m.typ = k.key || '_VC_model.sav') THEN key
              ELSE (SELECT fkey FROM fb) END AS model_key
  FROM k
), h AS (
  SELECT substring(typ, 1, length(typ) - length('_training_header.csv')) AS model_key, feature_columns
  FROM model_registry WHERE ends_with(typ, '_training_header.csv')
  QUALIFY row_number() OVER (PARTITION BY typ ORDER BY datetime DESC, path ASC) = 1
), j AS (
  SELECT f.*, r.model_key, h.feature_columns, MAP {'idd_static': idd_static, 'iddq_delta': iddq_delta, 'idd_dyn': idd_dyn, 'vth_n': vth_n, 'vth_p': vth_p, 'leak_io': leak_io, 'leak_gate': leak_gate, 'ro_freq': ro_freq, 'ro_freq_hv': ro_freq_hv, 'vmin': vmin, 'vmax_fail': vmax_fail, 'tdiode': tdiode, 'vref_trim': vref_trim, 'bg_trim': bg_trim, 'osc_trim': osc_trim, 'res_poly': res_poly, 'res_metal': res_metal, 'cap_mim': cap_mim, 'ioh_drive': ioh_drive, 'iol_drive': iol_drive, 'pll_lock_us': pll_lock_us, 'adc_inl': adc_inl, 'adc_dnl': adc_dnl, 'sram_vmin': sram_vmin} AS mm
  FROM f LEFT JOIN r USING (product_type, testprgrev) LEFT JOIN h ON h.model_key = r.model_key
)
SELECT lot, wafer, insertion, x, y, sbin_run1, model_key,
       CASE WHEN feature_columns IS NOT NULL
            THEN list_transform(feature_columns, lambda c: CAST(coalesce(mm[c], 0) AS DOUBLE)) END AS features
FROM j
